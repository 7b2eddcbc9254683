"""Reading the monitored tables and keeping curated tables as committed snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _commits(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The commit log at ``path``, or None if it doesn't exist. Any other fault is raised: a log that can't be
    read must not look like a table without data."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class SnapshotTable:
    """A table kept as a sequence of complete snapshots below one folder.

    ``commit`` writes the new snapshot to a folder of its own and only then appends one row
    to a small commit log; ``read`` returns the newest logged snapshot. A run that stops
    before its log row leaves a folder nobody reads, so readers never see partial output
    and a restarted run simply commits again. Nothing is ever deleted. A table has one writer at a
    time: of two runs that commit at once, one version would hide the other.
    """

    LOG = "version long, folder string, committed_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    @property
    def log_path(self) -> str:
        return f"{self.path}/commits"

    def current(self) -> tuple[int, str] | None:
        """(version, folder) of the newest committed snapshot, or None."""
        log = _commits(self.spark, self.log_path, self.LOG)
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "folder").first()
        return None if row is None else (int(row["version"]), row["folder"])

    def read(self, schema=None) -> DataFrame | None:
        cur = self.current()
        if cur is None:
            return None
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(cur[1])

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next snapshot and log it; returns the new version."""
        cur = self.current()
        version = 1 if cur is None else cur[0] + 1
        folder = f"{self.path}/snapshots/{version:010d}-{uuid.uuid4().hex}"
        writer = df.write.format(self.fmt).options(**self.options).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        entry = self.spark.createDataFrame(
            [(version, folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            self.LOG,
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version


PART = "part_key"


def hash_bucket(*cols: str, buckets: int = 16) -> F.Column:
    """A stable bucket 0..buckets-1 of the key columns, for partitioning by key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))


class PartitionedTable:
    """A table split into partitions that are versioned one by one.

    ``partition`` maps a row to its partition (for example the day of a key's timestamp,
    or a hash bucket of the key); it must depend on the key only, so every version of a
    key lands in the same partition. A commit writes only the partitions it is given, to a
    new folder, then appends one log row per written partition; ``read`` takes the newest
    logged folder of every partition. A merge of a delivery therefore rewrites only the
    partitions the delivery touches, readers never see partial output, and nothing is
    deleted. Like a :class:`SnapshotTable` it has one writer at a time.
    """

    LOG = f"version long, {PART} string, folder string"

    def __init__(self, spark: SparkSession, path: str, partition: F.Column, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        # Folder names hold 'k' + the hex of the partition's text: never escaped, and always
        # read back as the same string (no number or date inference).
        self.encoded = F.concat(F.lit("k"), F.hex(F.coalesce(partition.cast("string"), F.lit(""))))
        self.keys = list(keys)

    @property
    def log_path(self) -> str:
        return f"{self.path}/commits"

    def _latest(self) -> DataFrame | None:
        log = _commits(self.spark, self.log_path, self.LOG)
        return None if log is None else log.groupBy(PART).agg(F.max_by("folder", "version").alias("folder"), F.max("version").alias("version"))

    def version(self) -> int:
        latest = self._latest()
        if latest is None:
            return 0
        return int(latest.agg(F.max("version")).first()[0] or 0)

    def folders(self, keys: list[str] | None = None) -> list[str]:
        """Newest folder of each partition, or of the given partition keys only; a partition
        whose newest version is empty has none."""
        latest = self._latest()
        if latest is None:
            return []
        latest = latest.filter(F.col("folder").isNotNull())
        if keys is not None:
            latest = latest.filter(F.col(PART).isin(keys))
        # One row per partition: bounded by the partition count, not by the data.
        return [r["folder"] for r in latest.select("folder").collect()]

    def read(self, keys: list[str] | None = None) -> DataFrame | None:
        folders = self.folders(keys)
        if not folders:
            return None
        return self.spark.read.parquet(*folders)

    def partition_keys(self, df: DataFrame) -> list[str]:
        """The partitions ``df`` touches (a small list: one entry per partition)."""
        return [r[0] for r in df.select(self.encoded.alias(PART)).distinct().collect()]

    def commit(self, df: DataFrame, partitions: list[str] | None = None) -> int:
        """Write the partitions present in ``df`` as the next version; returns it.

        Partitions listed in ``partitions`` but absent from ``df`` become empty."""
        version = self.version() + 1
        folder = f"{self.path}/versions/{version:010d}-{uuid.uuid4().hex}"
        keyed = df.withColumn(PART, self.encoded)
        # Keeps each task to few partitions and still splits a partition that holds most of the
        # rows. Ranging would compute ``df`` twice, once to find the ranges.
        keyed.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(folder)
        files = self.spark.read.schema(keyed.schema).parquet(folder).inputFiles()
        # The file listing names each written partition folder; no data is read.
        found = {}
        for f in files:
            parent = f.rsplit("/", 1)[0]
            found[parent.rsplit(f"/{PART}=", 1)[1]] = parent
        written = self.spark.createDataFrame([(version, k, d) for k, d in sorted(found.items())], self.LOG)
        entries = written
        if partitions:
            emptied = self.spark.createDataFrame([(version, k, None) for k in partitions], self.LOG)
            entries = entries.unionByName(emptied.join(written.select(PART), PART, "left_anti"))
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        return version
