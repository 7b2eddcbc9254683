"""Live monitoring over record streams with Structured Streaming.

Sources are folders that receive Parquet files in arrival order (``ingested_at`` for
visits, ``received_at`` for samples). Every query keeps its progress in a checkpoint
folder, so a stopped stream restarts where it stopped.

Two kinds of operators:

* Windowed counts and verdicts use event-time windows with a watermark. The lateness
  allowance is a per-row rule (a record counts only if it arrived by the window end plus
  the allowance), and the watermark delay is chosen so that it never drops a record the
  rule counts; each window is emitted once, after its allowance has passed.
* Row-frame signals (50-record rolling frames, which streaming aggregations cannot
  express) run per micro-batch: the batch is merged into a curated record table and only
  the weeks it changes are recomputed from that table, so a late record revises every
  later row whose frame it enters. Both steps are idempotent, so a replayed batch after
  a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsewatch.functions import canonical_text, parse_iso_datetime
from pulsewatch.functions.timeparse import utc_instant, utc_wall_clock
from pulsewatch.operators.alerts import latest_row
from pulsewatch.operators.sequence import attach
from pulsewatch.plans import services as S
from pulsewatch.plans import visits as V
from pulsewatch.sources.merge import merge_latest, upsert
from pulsewatch.sources.scans import METRICS_SCHEMA, VISIT_SCHEMA
from pulsewatch.sources.tables import PartitionedTable, SnapshotTable, hash_bucket


def _struct(schema: Sequence[tuple[str, str]]) -> T.StructType:
    names = {"bigint": T.LongType(), "string": T.StringType(), "timestamp": T.TimestampNTZType()}
    return T.StructType([T.StructField(n, names[t]) for n, t in schema])


VISIT_STREAM_SCHEMA = _struct(VISIT_SCHEMA)
METRICS_STREAM_SCHEMA = _struct(METRICS_SCHEMA)

# Copies of a record carry the same arrival time, so deduplication state for a record can
# be dropped once the arrival-time watermark has passed it by this margin.
DEDUP_HORIZON = "1 hour"


def _arrivals(spark: SparkSession, schema: T.StructType, source_dir: str, files_per_batch: int | None) -> DataFrame:
    """The files of ``source_dir`` as a stream. A batch takes all files that came since the last one, or at
    most ``files_per_batch``: work that each batch repeats then doesn't grow with the number of files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def visit_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _arrivals(spark, VISIT_STREAM_SCHEMA, source_dir, files_per_batch)


def metrics_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _arrivals(spark, METRICS_STREAM_SCHEMA, source_dir, files_per_batch)


def event_time(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out``: the wall-clock ``timestamp_ntz`` column ``col`` as an instant, reading the wall
    clock as UTC. Watermarks need instants; built from the clock's own fields, so that no
    hour is skipped or doubled whatever the session time zone."""
    return df.withColumn(out, utc_instant(F.col(col)))


def wall_clock(spark: SparkSession, col: str) -> F.Column:
    """Inverse of :func:`event_time`: an instant back to its UTC wall clock."""
    return utc_wall_clock(F.col(col))


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- exactly-once forwarding ---------------------------------------------------------


def start_metrics_dedup(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Forward each sample_id once, at its first delivery; later copies are dropped.

    The file sink and the checkpoint make the output exactly-once across restarts.
    """
    stream = event_time(metrics_stream(spark, source_dir), "received_at", "_arrival")
    deduped = stream.withWatermark("_arrival", DEDUP_HORIZON).dropDuplicatesWithinWatermark(["sample_id"]).drop("_arrival")
    writer = deduped.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now)


# --- windowed verdicts and counts ----------------------------------------------------

SERVICE_WINDOW = "5 minutes"
SERVICE_ALLOWANCE_MINUTES = 10
VISIT_WINDOW = "1 hour"
VISIT_ALLOWANCE_HOURS = 2


def _service_windows(stream: DataFrame) -> DataFrame:
    samples = S.signals(stream).withColumn("service", canonical_text(F.col("service")))
    # A counted sample arrives by window end + 10 min and was observed in the window, so
    # the newest observation seen so far is at most 15 minutes ahead of it.
    samples = event_time(samples, "observed_at", "_event")
    return samples.withWatermark("_event", "15 minutes").withColumn("_w", F.window("_event", SERVICE_WINDOW))


def _service_in_time() -> F.Column:
    return F.col("_arrival") <= F.col("_w.end") + F.expr(f"INTERVAL {SERVICE_ALLOWANCE_MINUTES} MINUTES")


def start_service_windows(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    late_counts_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Five-minute verdicts per service, emitted once per window after its allowance, plus a
    running count of dropped late samples per service (written as table snapshots)."""
    windows = _service_windows(event_time(metrics_stream(spark, source_dir), "received_at", "_arrival"))
    counted = (
        windows.filter(_service_in_time())
        .drop("_w")
        .dropDuplicatesWithinWatermark(["sample_id"])
        .groupBy("service", F.window("_event", SERVICE_WINDOW).alias("_w"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("error_rate").alias("avg_error_rate"),
            F.avg("avg_latency_ms").alias("avg_latency_ms"),
        )
        .select(
            "service",
            wall_clock(spark, "_w.start").alias("window_start"),
            wall_clock(spark, "_w.end").alias("window_end"),
            "samples",
            "avg_error_rate",
            "avg_latency_ms",
            S.verdict().alias("system_state"),
        )
    )
    main = _start(
        counted.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
        f"{checkpoint_dir}/windows",
        available_now,
    )
    arrivals = event_time(event_time(metrics_stream(spark, source_dir), "received_at", "_arrival"), "observed_at", "_event")
    late = (
        arrivals.withColumn("_w", F.window("_event", SERVICE_WINDOW))
        .filter(~_service_in_time())
        .withColumn("service", canonical_text(F.col("service")))
        .withWatermark("_arrival", DEDUP_HORIZON)
        .dropDuplicatesWithinWatermark(["sample_id"])
        .groupBy("service")
        .agg(F.count(F.lit(1)).alias("late_samples"))
    )
    late_table = SnapshotTable(spark, late_counts_dir)
    side = _start(
        late.writeStream.outputMode("complete").foreachBatch(lambda df, _id: late_table.commit(df.coalesce(1))),
        f"{checkpoint_dir}/late",
        available_now,
    )
    return [main, side]


def _visit_times(stream: DataFrame) -> DataFrame:
    visits = stream.withColumn("visit_datetime", parse_iso_datetime(F.col("visit_date"))).filter(
        F.col("visit_datetime").isNotNull()
    )
    return event_time(event_time(visits, "visit_datetime", "_event"), "ingested_at", "_arrival")


def _visit_in_time() -> F.Column:
    return F.col("_arrival") <= F.col("_w.end") + F.expr(f"INTERVAL {VISIT_ALLOWANCE_HOURS} HOURS")


def start_visit_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Hourly arrivals per hospital with LWBS counts and mean wait, emitted once per window
    after a two-hour allowance; visits arriving later go to ``late_dir``."""
    visits = _visit_times(visit_stream(spark, source_dir))
    # A counted visit arrives by window end + 2 h and happened in the hour, so the newest
    # visit time seen so far is at most 3 hours ahead of it.
    windowed = visits.withWatermark("_event", "3 hours").withColumn("_w", F.window("_event", VISIT_WINDOW))
    lwbs = V.indicator_flags()["left_without_being_seen_flag"]
    counted = (
        windowed.filter(_visit_in_time())
        .drop("_w")
        .dropDuplicatesWithinWatermark(["visit_id"])
        .groupBy("hospital_id", F.window("_event", VISIT_WINDOW).alias("_w"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(lwbs == 1).alias("lwbs_visits"),
            F.avg("wait_min").alias("avg_wait_min"),
        )
        .select(
            "hospital_id",
            wall_clock(spark, "_w.start").alias("window_start"),
            wall_clock(spark, "_w.end").alias("window_end"),
            "visits",
            "lwbs_visits",
            "avg_wait_min",
        )
    )
    main = _start(
        counted.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
        f"{checkpoint_dir}/windows",
        available_now,
    )
    late = (
        _visit_times(visit_stream(spark, source_dir))
        .withColumn("_w", F.window("_event", VISIT_WINDOW))
        .filter(~_visit_in_time())
        .withWatermark("_arrival", DEDUP_HORIZON)
        .dropDuplicatesWithinWatermark(["visit_id"])
        .drop("_w", "_event", "_arrival")
    )
    side = _start(
        late.writeStream.format("parquet").option("path", late_dir).outputMode("append"),
        f"{checkpoint_dir}/late",
        available_now,
    )
    return [main, side]


# --- daily service table -------------------------------------------------------------


def service_days_table(spark: SparkSession, table_dir: str) -> SnapshotTable:
    """The daily verdict table: one row per service and day, small at any data volume."""
    return SnapshotTable(spark, table_dir)


def samples_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Every sample once, partitioned by the day it was observed."""
    return PartitionedTable(spark, path, F.to_date("observed_at"), ["sample_id"])


def start_service_daily(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily verdict table current, however late and in whatever order samples arrive.

    Each batch is merged into a table of samples beside the verdicts, and the days it touches
    are judged again from all their samples. A replayed batch changes nothing.
    """
    table = service_days_table(spark, table_dir)
    curated = samples_table(spark, f"{table_dir}-samples")

    def apply(batch: DataFrame, _batch_id: int) -> None:
        days = curated.partition_keys(batch)
        if not days:
            return
        merge_latest(curated, batch, ["sample_id"], ["received_at"])
        samples = S.with_service_name(S.signals(curated.read(days))).withColumn("obs_day", F.to_date("observed_at"))
        upsert(table, S.summarize(samples, by=("service", "obs_day"), count_samples=True), ["service", "obs_day"])

    return _start(metrics_stream(spark, source_dir).writeStream.foreachBatch(apply), checkpoint_dir, available_now)


# --- row-frame signals, recomputed where records changed -------------------------------


class TableRefresh:
    """Per micro-batch: merge records into ``curated`` and derive the whole ``output`` from it again."""

    def __init__(
        self,
        spark: SparkSession,
        curated_dir: str,
        output_dir: str,
        key: str,
        latest_by: str,
        derive: Callable[[DataFrame], DataFrame],
    ):
        self.curated = PartitionedTable(spark, curated_dir, hash_bucket(key), [key])
        self.output = SnapshotTable(spark, output_dir)
        self.key = key
        self.latest_by = latest_by
        self.derive = derive

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_latest(self.curated, batch, [self.key], [self.latest_by])
            records = self.curated.read()
            if records is not None:
                self.output.commit(self.derive(records))
        finally:
            batch.unpersist()


WEEK = "week"


def _week(time: F.Column) -> F.Column:
    """The Monday before ``time``. Missing times come first in every order and share the earliest week."""
    return F.greatest(F.lit("0001-01-01").cast("date"), F.trunc(F.to_date(time), "week"))


class WeekRefresh:
    """Per micro-batch: merge records into ``curated`` and recompute the output of the weeks they change.

    ``derive`` maps records to output rows, each from its record and the ``lookback`` records before it
    in its group's order of time. A changed record (new, or the old version of a replaced one) thus alters
    its own week and those that begin within ``lookback`` records after it. These weeks are derived again,
    with as many weeks before them as hold ``lookback`` records; all others stay as they are. The result
    equals deriving everything. Both tables are partitioned by week, so old weeks are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        curated_dir: str,
        output_dir: str,
        columns: Sequence[str],
        latest_by: str,
        derive: Callable[[DataFrame], DataFrame],
        group: str,
        time_of: Callable[[DataFrame], F.Column],
        out_time: str,
        lookback: int,
    ):
        """``columns``: what is kept of a record, its key first."""
        self.key = columns[0]
        self.curated = PartitionedTable(spark, curated_dir, F.col(WEEK), [self.key])
        self.weekly = self.output = PartitionedTable(spark, output_dir, _week(F.col(out_time)), [group])
        self.changes = SnapshotTable(spark, f"{output_dir}-changes")
        self.columns = list(columns)
        self.latest_by = latest_by
        self.derive = derive
        self.group = group
        self.time_of = time_of
        self.out_time = out_time
        self.lookback = lookback

    def changed(self, records: DataFrame, batch_id: int) -> DataFrame:
        """(group, week) of the batch's records and of the versions they replace.

        Written before the merge: when a stopped batch is replayed, the replaced versions may
        be gone from the curated table, and the first attempt's list still names them.
        """
        weeks = lambda df: df.select(self.group, WEEK).distinct()
        rows = weeks(records)
        before = self.curated.read()
        if before is not None:
            same = F.col(f"b.{self.key}").eqNullSafe(F.col(f"r.{self.key}"))
            replaced = before.alias("b").join(records.select(self.key).alias("r"), same, "left_semi")
            rows = weeks(replaced).unionByName(rows)
        noted = self.changes.read()
        if noted is not None:
            rows = rows.unionByName(noted.filter(F.col("_batch") == batch_id).drop("_batch"))
        self.changes.commit(rows.distinct().withColumn("_batch", F.lit(batch_id).cast("long")))
        return self.changes.read().drop("_batch")

    def affected(self, changed: DataFrame) -> DataFrame:
        """(group, week, again): the weeks to read, and whether their output is to be derived again."""
        counts = self.curated.read().groupBy(self.group, WEEK).agg(F.count("*").alias("n"))
        weeks = (
            counts.withColumn("changed", F.lit(False))
            .unionByName(changed.select(self.group, WEEK, F.lit(0).cast("long").alias("n"), F.lit(True).alias("changed")))
            .groupBy(self.group, WEEK)
            .agg(F.sum("n").alias("n"), F.max("changed").alias("changed"))
        )
        order = Window.partitionBy(self.group).orderBy(WEEK)
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        later = order.rowsBetween(1, Window.unboundedFollowing)
        first, end = F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.col("_first") + F.col("n")
        weeks = weeks.withColumn("_first", first).withColumn("_end", end)
        since = F.col("_first") - F.last(F.when(F.col("changed"), F.col("_end")), ignorenulls=True).over(earlier)
        weeks = weeks.withColumn("again", F.col("changed") | F.coalesce(since < self.lookback, F.lit(False)))
        until = F.first(F.when(F.col("again"), F.col("_first")), ignorenulls=True).over(later) - F.col("_end")
        weeks = weeks.withColumn("_read", F.col("again") | F.coalesce(until < self.lookback, F.lit(False)))
        return weeks.filter("_read").select(self.group, WEEK, "again").checkpoint(eager=True)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.select(*self.columns, _week(self.time_of(batch)).alias(WEEK)).persist()
        try:
            changed = self.changed(records, batch_id)
            partitions = self.curated.partition_keys(changed)
            if not partitions:
                return
            merge_latest(self.curated, records, [self.key], [self.latest_by], partitions)
        finally:
            records.unpersist()
        weeks = self.affected(changed)
        again, on, bound = weeks.filter("again").drop("again"), [self.group, WEEK], weeks.count()
        context = attach(self.curated.read(self.curated.partition_keys(weeks)), weeks.drop("again"), on, bound)
        fresh = self.derive(context)
        columns = fresh.columns
        fresh = attach(fresh.withColumn(WEEK, _week(F.col(self.out_time))), again, on, bound)
        touched = self.curated.partition_keys(again)
        previous = self.weekly.read(touched)
        if previous is not None:
            kept = attach(previous.withColumn(WEEK, _week(F.col(self.out_time))), again, on, bound, "left_anti")
            fresh = kept.select(*columns).unionByName(fresh.select(*columns))
        self.weekly.commit(fresh.select(*columns), partitions=touched)


class LatestRefresh(WeekRefresh):
    """A :class:`WeekRefresh` whose ``output`` holds one row per group, the latest of its weekly rows."""

    def __init__(self, spark: SparkSession, curated_dir: str, output_dir: str, *args):
        super().__init__(spark, curated_dir, f"{output_dir}-weekly", *args)
        self.output = SnapshotTable(spark, output_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        rows = self.weekly.read()
        if rows is not None:
            self.output.commit(latest_row(rows, [self.out_time, self.key], [self.group]).select(*rows.columns))


def start_refresh(
    stream: DataFrame, refresh: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    return _start(stream.writeStream.foreachBatch(refresh), checkpoint_dir, available_now)


def _visit_time(df: DataFrame) -> F.Column:
    return parse_iso_datetime(F.col("visit_date"))


VISIT_COLUMNS = ("visit_id", "hospital_id", "visit_date", "outcome", "wait_min", "satisfaction", "nurse_ratio", "ingested_at")


def visit_assessment_refresh(spark: SparkSession, curated_dir: str, output_dir: str) -> TableRefresh:
    def derive(records: DataFrame) -> DataFrame:
        return V.summarize_visits(V.score_visits(records).df).select(*V.ASSESSMENT_COLUMNS).coalesce(1)

    return TableRefresh(spark, curated_dir, output_dir, "visit_id", "ingested_at", derive)


def visit_series_refresh(spark: SparkSession, curated_dir: str, output_dir: str) -> WeekRefresh:
    by = ("hospital_id",)

    def derive(records: DataFrame) -> DataFrame:
        return V.series_output(V.monitoring_series(V.score_visits(records, by=by), by=by), by)

    return WeekRefresh(
        spark, curated_dir, output_dir, VISIT_COLUMNS, "ingested_at", derive, "hospital_id",
        _visit_time, "visit_datetime", V.DEFAULT.window - 1,
    )


def visit_alerts_refresh(spark: SparkSession, curated_dir: str, output_dir: str) -> WeekRefresh:
    def derive(records: DataFrame) -> DataFrame:
        scored = V.score_visits(records, by=("hospital_id",)).df
        return scored.filter(F.col("anomaly_count") > 0).select(
            "visit_id", "hospital_id", "visit_datetime", "anomaly_count", "system_state_row"
        )

    return WeekRefresh(
        spark, curated_dir, output_dir, VISIT_COLUMNS, "ingested_at", derive, "hospital_id",
        _visit_time, "visit_datetime", V.DEFAULT.window - 1,
    )


def hospital_status_refresh(spark: SparkSession, curated_dir: str, output_dir: str) -> WeekRefresh:
    by = ("hospital_id",)

    def derive(records: DataFrame) -> DataFrame:
        series = V.series_output(V.monitoring_series(V.score_visits(records, by=by), by=by), by)
        weekly = series.withColumn(WEEK, _week(F.col("visit_datetime")))
        return latest_row(weekly, ["visit_datetime", "visit_id"], [*by, WEEK]).select(
            "hospital_id",
            "visit_id",
            "visit_datetime",
            V.WAIT,
            V.SATISFACTION,
            "anomaly_count",
            V.row_state(F.col("anomaly_count")).alias("current_status"),
        )

    return LatestRefresh(
        spark, curated_dir, output_dir, VISIT_COLUMNS, "ingested_at", derive, "hospital_id",
        _visit_time, "visit_datetime", V.DEFAULT.window - 1,
    )


def host_signals_refresh(spark: SparkSession, curated_dir: str, output_dir: str) -> WeekRefresh:
    def derive(records: DataFrame) -> DataFrame:
        return S.rolling_host_signals(records).df.select(
            "sample_id",
            "host",
            "observed_at",
            "rolling_error_rate",
            "rolling_latency_ms",
            "error_rate_anomaly",
            "latency_anomaly",
        )

    return WeekRefresh(
        spark, curated_dir, output_dir, METRICS_STREAM_SCHEMA.names, "received_at", derive, "host",
        lambda df: F.col("observed_at"), "observed_at", S.DEFAULT.window - 1,
    )
