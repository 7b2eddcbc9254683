"""Reference SQL (DuckDB dialect) stating what the emergency-department jobs return.

Each constant is a complete query over the views ``ed_visits`` and ``hospitals``. They run
in one process on small tables and serve as tests of the Spark jobs in ``ed_jobs``.
"""

# Distinct visits with visit_datetime: trimmed text of the accepted ISO layouts that is a
# real calendar time, else NULL.
PARSED_VISITS_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(visit_date, '^\s+|\s+$', '', 'g'),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN try_cast(regexp_replace(visit_date, '^\s+|\s+$', '', 'g') AS TIMESTAMP)
    END AS visit_datetime
  FROM (SELECT DISTINCT * FROM ed_visits)
),
flagged AS (
  SELECT *,
    CAST(outcome = 'Left Without Being Seen' AS BIGINT) AS left_without_being_seen_flag,
    CAST(wait_min > 180 AS BIGINT) AS high_wait_flag
  FROM parsed
)"""

_RULES = r"""
ruled AS (
  SELECT *,
    rolling_avg_wait_time > 120.0::DOUBLE AS wait_time_anomaly,
    rolling_avg_satisfaction < 2.5::DOUBLE AS satisfaction_anomaly,
    rolling_left_without_being_seen_rate > 0.08::DOUBLE AS lwbs_anomaly,
    rolling_avg_nurse_patient_ratio < 3.0::DOUBLE AS staffing_anomaly
  FROM rolled
),
counted AS (
  SELECT *,
    CAST(wait_time_anomaly AS BIGINT) + CAST(satisfaction_anomaly AS BIGINT)
      + CAST(lwbs_anomaly AS BIGINT) + CAST(staffing_anomaly AS BIGINT) AS anomaly_count
  FROM ruled
),
scored AS (
  SELECT *,
    CASE WHEN anomaly_count >= 3 THEN 'CRITICAL' WHEN anomaly_count >= 1 THEN 'WARNING' ELSE 'STABLE' END
      AS system_state_row
  FROM counted
),
series AS (
  SELECT hospital_id, visit_id, visit_datetime,
    round_even(rolling_avg_wait_time * 100, 0) / 100 AS rolling_avg_wait_time,
    round_even(rolling_avg_satisfaction * 100, 0) / 100 AS rolling_avg_satisfaction,
    round_even(rolling_left_without_being_seen_rate * 100, 0) / 100 AS rolling_left_without_being_seen_rate,
    round_even(rolling_avg_nurse_patient_ratio * 100, 0) / 100 AS rolling_avg_nurse_patient_ratio,
    anomaly_count, system_state_row
  FROM scored
  WHERE visit_datetime IS NOT NULL AND rolling_avg_wait_time IS NOT NULL
    AND rolling_avg_satisfaction IS NOT NULL AND rolling_left_without_being_seen_rate IS NOT NULL
    AND rolling_avg_nurse_patient_ratio IS NOT NULL AND anomaly_count IS NOT NULL
)"""

_ROLLING_SELECT = r"""
    CASE WHEN count(wait_min) OVER w >= 10 THEN avg(wait_min) OVER w END AS rolling_avg_wait_time,
    CASE WHEN count(satisfaction) OVER w >= 10 THEN avg(satisfaction) OVER w END AS rolling_avg_satisfaction,
    CASE WHEN count(left_without_being_seen_flag) OVER w >= 10
         THEN avg(left_without_being_seen_flag) OVER w END AS rolling_left_without_being_seen_rate,
    CASE WHEN count(nurse_ratio) OVER w >= 10 THEN avg(nurse_ratio) OVER w END AS rolling_avg_nurse_patient_ratio,
    CASE WHEN count(wait_min) OVER w >= 10 THEN stddev_samp(wait_min) OVER w END AS rolling_std_wait_time"""

# Scoring over one global order: visit_datetime (NULL first), then visit_id.
SCORED_VISITS_CTE = (
    PARSED_VISITS_CTE
    + r""",
rolled AS (
  SELECT *,"""
    + _ROLLING_SELECT
    + r"""
  FROM flagged
  WINDOW w AS (ORDER BY visit_datetime ASC NULLS FIRST, visit_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),"""
    + _RULES
)

# Scoring with order and frames per hospital.
SCORED_VISITS_BY_HOSPITAL_CTE = (
    PARSED_VISITS_CTE
    + r""",
rolled AS (
  SELECT *,"""
    + _ROLLING_SELECT
    + r"""
  FROM flagged
  WINDOW w AS (PARTITION BY hospital_id ORDER BY visit_datetime ASC NULLS FIRST, visit_id
               ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),"""
    + _RULES
)

_ASSESSMENT_AGGS = r"""
    avg(wait_min) AS avg_total_wait_time,
    avg(satisfaction) AS avg_patient_satisfaction,
    avg(nurse_ratio) AS avg_nurse_patient_ratio,
    avg(left_without_being_seen_flag) AS avg_left_without_being_seen_rate,
    avg(high_wait_flag) AS high_wait_rate,
    avg(rolling_avg_wait_time) AS avg_rolling_wait_time,
    avg(rolling_avg_satisfaction) AS avg_rolling_satisfaction,
    avg(rolling_left_without_being_seen_rate) AS avg_rolling_lwbs_rate,
    avg(rolling_avg_nurse_patient_ratio) AS avg_rolling_nurse_patient_ratio,
    max(anomaly_count) AS max_anomaly_count,
    avg(anomaly_count) AS avg_anomaly_count"""

_VERDICT = r"""
    CASE WHEN max_anomaly_count >= 2
           OR (avg_rolling_wait_time > 120.0::DOUBLE AND avg_rolling_nurse_patient_ratio < 3.0::DOUBLE)
         THEN 'CRITICAL'
         WHEN avg_anomaly_count >= 1 THEN 'WARNING'
         ELSE 'STABLE' END AS system_state"""

_ASSESSMENT_COLUMNS = r"""avg_total_wait_time, avg_patient_satisfaction, avg_nurse_patient_ratio,
  avg_left_without_being_seen_rate, high_wait_rate, avg_rolling_wait_time, avg_rolling_satisfaction,
  avg_rolling_lwbs_rate, avg_rolling_nurse_patient_ratio, max_anomaly_count, avg_anomaly_count"""

SCORED_VISITS_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id, visit_datetime, wait_min, satisfaction, nurse_ratio, left_without_being_seen_flag,
  high_wait_flag, rolling_avg_wait_time, rolling_avg_satisfaction, rolling_left_without_being_seen_rate,
  rolling_avg_nurse_patient_ratio, wait_time_anomaly, satisfaction_anomaly, lwbs_anomaly, staffing_anomaly,
  anomaly_count, system_state_row
FROM scored"""
)

VISIT_ASSESSMENT_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r""",
agg AS (SELECT"""
    + _ASSESSMENT_AGGS
    + r"""
  FROM scored)
SELECT """
    + _ASSESSMENT_COLUMNS
    + ","
    + _VERDICT
    + r"""
FROM agg"""
)

PARSE_VISIT_TIME_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r"""
SELECT visit_id, visit_date, visit_datetime, visit_datetime IS NOT NULL AS parsed FROM parsed"""
)

VISIT_TIME_ORDER_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r"""
SELECT visit_id, visit_datetime,
  row_number() OVER (ORDER BY visit_datetime ASC NULLS FIRST, visit_id) - 1 AS row_pos
FROM parsed"""
)

ROLLING_WAIT_STD_SQL = (
    "WITH " + SCORED_VISITS_CTE + r"""
SELECT visit_id, rolling_std_wait_time FROM scored"""
)

ANOMALOUS_VISITS_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id, visit_datetime, wait_time_anomaly, satisfaction_anomaly, lwbs_anomaly, staffing_anomaly,
  anomaly_count, system_state_row
FROM scored WHERE anomaly_count > 0"""
)

ANOMALY_REASONS_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id, anomaly_count,
  list_filter([CASE WHEN wait_time_anomaly THEN 'wait_time' END,
               CASE WHEN satisfaction_anomaly THEN 'satisfaction' END,
               CASE WHEN lwbs_anomaly THEN 'lwbs' END,
               CASE WHEN staffing_anomaly THEN 'staffing' END], lambda x: x IS NOT NULL) AS reasons
FROM scored WHERE anomaly_count > 0"""
)

VISIT_MONITORING_SERIES_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id, visit_datetime, rolling_avg_wait_time, rolling_avg_satisfaction,
  rolling_left_without_being_seen_rate, rolling_avg_nurse_patient_ratio, anomaly_count, system_state_row
FROM series"""
)

LATEST_SNAPSHOT_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id, visit_datetime, rolling_avg_wait_time, rolling_avg_satisfaction, anomaly_count
FROM series ORDER BY visit_datetime DESC, visit_id DESC LIMIT 1"""
)

CURRENT_STATUS_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id, visit_datetime, anomaly_count,
  CASE WHEN anomaly_count >= 3 THEN 'CRITICAL' WHEN anomaly_count >= 1 THEN 'WARNING' ELSE 'STABLE' END
    AS current_status
FROM series ORDER BY visit_datetime DESC, visit_id DESC LIMIT 1"""
)

SEVERITY_BAND_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id,
  CASE WHEN rolling_avg_wait_time >= 138.0::DOUBLE THEN 'red'
       WHEN rolling_avg_wait_time >= 120.0::DOUBLE THEN 'orange' ELSE 'green' END AS wait_color,
  CASE WHEN rolling_avg_satisfaction <= 2.52::DOUBLE THEN 'red'
       WHEN rolling_avg_satisfaction <= 2.8::DOUBLE THEN 'orange' ELSE 'green' END AS satisfaction_color
FROM series"""
)

ANOMALY_SEVERITY_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id,
  CASE WHEN anomaly_count >= 3 THEN 'red' WHEN anomaly_count = 2 THEN 'orange'
       WHEN anomaly_count = 1 THEN 'gold' ELSE 'green' END AS anomaly_color
FROM series"""
)

STATE_SEVERITY_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT visit_id,
  CASE WHEN system_state_row = 'CRITICAL' THEN 'red' WHEN system_state_row = 'WARNING' THEN 'orange'
       ELSE 'green' END AS state_color
FROM series"""
)

ALERT_TIMELINE_SQL = (
    "WITH " + SCORED_VISITS_CTE + r"""
SELECT visit_id, least(anomaly_count, 3) AS alert_level FROM series"""
)

_LATEST = r""",
latest AS (SELECT * FROM series ORDER BY visit_datetime DESC, visit_id DESC LIMIT 1)"""

KPI_TABLE_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + _LATEST
    + r"""
SELECT 1::BIGINT AS kpi, 'Rolling Wait Time' AS title, rolling_avg_wait_time AS kpi_value,
  format('{:.1f}', rolling_avg_wait_time) || ' min' AS value_text, 'Threshold: 120' AS subtitle,
  CASE WHEN rolling_avg_wait_time >= 138.0::DOUBLE THEN 'red'
       WHEN rolling_avg_wait_time >= 120.0::DOUBLE THEN 'orange' ELSE 'green' END AS color
FROM latest
UNION ALL
SELECT 2, 'Rolling Satisfaction', rolling_avg_satisfaction, format('{:.2f}', rolling_avg_satisfaction),
  'Warn: 2.8 | Crit: 2.5',
  CASE WHEN rolling_avg_satisfaction <= 2.52::DOUBLE THEN 'red'
       WHEN rolling_avg_satisfaction <= 2.8::DOUBLE THEN 'orange' ELSE 'green' END
FROM latest
UNION ALL
SELECT 3, 'Current Anomaly Level', anomaly_count::DOUBLE, anomaly_count::VARCHAR, 'Combined active signals',
  CASE WHEN anomaly_count >= 3 THEN 'red' WHEN anomaly_count = 2 THEN 'orange'
       WHEN anomaly_count = 1 THEN 'gold' ELSE 'green' END
FROM latest
UNION ALL
SELECT 4, 'System State', NULL::DOUBLE,
  CASE WHEN anomaly_count >= 3 THEN 'CRITICAL' WHEN anomaly_count >= 1 THEN 'WARNING' ELSE 'STABLE' END,
  'Current overall status',
  CASE WHEN anomaly_count >= 3 THEN 'red' WHEN anomaly_count >= 1 THEN 'orange' ELSE 'green' END
FROM latest"""
)

_NEXT = r""",
nexted AS (
  SELECT *, lead(visit_datetime) OVER (ORDER BY visit_datetime, visit_id) AS next_datetime,
    row_number() OVER (ORDER BY visit_datetime, visit_id) - 1 AS sp
  FROM series
)"""

ALERT_SPANS_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + _NEXT
    + r"""
SELECT visit_id, visit_datetime AS span_start, next_datetime AS span_end
FROM nexted WHERE rolling_avg_wait_time > 120.0::DOUBLE AND next_datetime IS NOT NULL"""
)

TIERED_ALERT_SPANS_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + _NEXT
    + r"""
SELECT visit_id, 'warning' AS tier, visit_datetime AS span_start, next_datetime AS span_end
FROM nexted WHERE rolling_avg_satisfaction < 2.8::DOUBLE AND next_datetime IS NOT NULL
UNION ALL
SELECT visit_id, 'critical', visit_datetime, next_datetime
FROM nexted WHERE rolling_avg_satisfaction < 2.5::DOUBLE AND next_datetime IS NOT NULL"""
)

_SPAN_ROWS = r""",
span_rows AS (
  SELECT 'wait' AS tier, * FROM nexted WHERE rolling_avg_wait_time > 120.0::DOUBLE AND next_datetime IS NOT NULL
  UNION ALL
  SELECT 'satisfaction_warning', * FROM nexted
  WHERE rolling_avg_satisfaction < 2.8::DOUBLE AND next_datetime IS NOT NULL
  UNION ALL
  SELECT 'satisfaction_critical', * FROM nexted
  WHERE rolling_avg_satisfaction < 2.5::DOUBLE AND next_datetime IS NOT NULL
),
islands AS (
  SELECT *, sp - row_number() OVER (PARTITION BY tier ORDER BY sp) AS island FROM span_rows
)"""

ALERT_PERIODS_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + _NEXT
    + _SPAN_ROWS
    + r"""
SELECT tier, arg_min(visit_id, sp) AS first_visit_id, arg_max(visit_id, sp) AS last_visit_id,
  min(visit_datetime) AS period_start, arg_max(next_datetime, sp) AS period_end, count(*) AS spans
FROM islands GROUP BY tier, island"""
)

TIMELINE_SAMPLE_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + _NEXT
    + r""",
n AS (SELECT count(*) AS n FROM series)
SELECT sp AS row_pos, visit_id, visit_datetime, strftime(visit_datetime, '%Y-%m-%d') AS date_label
FROM nexted, n WHERE sp % greatest(1, n // 8) = 0"""
)

WAIT_SATISFACTION_PROFILE_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM ed_visits),
bins AS (
  SELECT CAST(floor(wait_min / 10) * 10 AS BIGINT) AS wait_time_bin, count(*) AS visits,
    avg(satisfaction) AS avg_patient_satisfaction
  FROM v GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY wait_time_bin ASC NULLS FIRST) AS bin_rank FROM bins"""

WAIT_PROFILE_BY_HOSPITAL_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM ed_visits)
SELECT hospital_id, CAST(floor(wait_min / 10) * 10 AS BIGINT) AS wait_time_bin, count(*) AS visits,
  avg(satisfaction) AS avg_patient_satisfaction
FROM v GROUP BY 1, 2"""

WAIT_SATISFACTION_TREND_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM ed_visits WHERE wait_min IS NOT NULL AND satisfaction IS NOT NULL),
g AS (
  SELECT hospital_id, count(*) AS pairs, var_samp(wait_min) AS vx, var_samp(satisfaction) AS vy,
    regr_slope(satisfaction, wait_min) AS slope, regr_intercept(satisfaction, wait_min) AS intercept,
    corr(satisfaction, wait_min) AS r
  FROM v GROUP BY 1
)
SELECT hospital_id, pairs,
  CASE WHEN pairs >= 2 AND vx > 0 THEN slope END AS slope,
  CASE WHEN pairs >= 2 AND vx > 0 THEN intercept END AS intercept,
  CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN r END AS correlation
FROM g"""

VISIT_DRIFT_BY_HOSPITAL_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r""",
d AS (
  SELECT hospital_id, visit_datetime < TIMESTAMP '2025-10-01 00:00:00' AS base,
    wait_min::DOUBLE AS wait_min, satisfaction::DOUBLE AS satisfaction, nurse_ratio::DOUBLE AS nurse_ratio,
    left_without_being_seen_flag::DOUBLE AS lwbs_rate
  FROM flagged WHERE visit_datetime IS NOT NULL
),
long AS (
  UNPIVOT d ON wait_min, satisfaction, nurse_ratio, lwbs_rate INTO NAME metric VALUE v
),
m AS (
  SELECT h.hospital_id, k.metric,
    avg(CASE WHEN l.base THEN l.v END) AS baseline_mean,
    avg(CASE WHEN NOT l.base THEN l.v END) AS current_mean
  FROM (SELECT DISTINCT hospital_id FROM d) h
  CROSS JOIN (VALUES ('wait_min'), ('satisfaction'), ('nurse_ratio'), ('lwbs_rate')) k(metric)
  LEFT JOIN long l ON l.hospital_id = h.hospital_id AND l.metric = k.metric
  GROUP BY 1, 2
)
SELECT hospital_id, metric, baseline_mean, current_mean, current_mean - baseline_mean AS difference,
  CASE WHEN baseline_mean <> 0 THEN (current_mean - baseline_mean) / baseline_mean END AS relative_change,
  coalesce(abs(CASE WHEN baseline_mean <> 0 THEN (current_mean - baseline_mean) / baseline_mean END) > 0.2,
           false) AS drifted
FROM m"""
)

VISIT_ASSESSMENT_BY_HOSPITAL_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + r""",
agg AS (SELECT hospital_id, count(*) AS visits,"""
    + _ASSESSMENT_AGGS
    + r"""
  FROM scored GROUP BY hospital_id)
SELECT hospital_id, visits, """
    + _ASSESSMENT_COLUMNS
    + ","
    + _VERDICT
    + r"""
FROM agg"""
)

VISIT_SERIES_BY_HOSPITAL_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + r"""
SELECT hospital_id, visit_id, visit_datetime, rolling_avg_wait_time, rolling_avg_satisfaction,
  rolling_left_without_being_seen_rate, rolling_avg_nurse_patient_ratio, anomaly_count, system_state_row
FROM series"""
)

_LATEST_BY_HOSPITAL = r""",
latest AS (
  SELECT * FROM series
  QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY visit_datetime DESC, visit_id DESC) = 1
)"""

LATEST_STATUS_BY_HOSPITAL_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + _LATEST_BY_HOSPITAL
    + r"""
SELECT hospital_id, visit_id, visit_datetime, rolling_avg_wait_time, rolling_avg_satisfaction, anomaly_count,
  CASE WHEN anomaly_count >= 3 THEN 'CRITICAL' WHEN anomaly_count >= 1 THEN 'WARNING' ELSE 'STABLE' END
    AS current_status
FROM latest"""
)

KPI_CARDS_BY_HOSPITAL_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + _LATEST_BY_HOSPITAL
    + r"""
SELECT hospital_id, 1::BIGINT AS kpi, 'Rolling Wait Time' AS title, rolling_avg_wait_time AS kpi_value,
  format('{:.1f}', rolling_avg_wait_time) || ' min' AS value_text, 'Threshold: 120' AS subtitle,
  CASE WHEN rolling_avg_wait_time >= 138.0::DOUBLE THEN 'red'
       WHEN rolling_avg_wait_time >= 120.0::DOUBLE THEN 'orange' ELSE 'green' END AS color
FROM latest
UNION ALL
SELECT hospital_id, 2, 'Rolling Satisfaction', rolling_avg_satisfaction,
  format('{:.2f}', rolling_avg_satisfaction), 'Warn: 2.8 | Crit: 2.5',
  CASE WHEN rolling_avg_satisfaction <= 2.52::DOUBLE THEN 'red'
       WHEN rolling_avg_satisfaction <= 2.8::DOUBLE THEN 'orange' ELSE 'green' END
FROM latest
UNION ALL
SELECT hospital_id, 3, 'Current Anomaly Level', anomaly_count::DOUBLE, anomaly_count::VARCHAR,
  'Combined active signals',
  CASE WHEN anomaly_count >= 3 THEN 'red' WHEN anomaly_count = 2 THEN 'orange'
       WHEN anomaly_count = 1 THEN 'gold' ELSE 'green' END
FROM latest
UNION ALL
SELECT hospital_id, 4, 'System State', NULL::DOUBLE,
  CASE WHEN anomaly_count >= 3 THEN 'CRITICAL' WHEN anomaly_count >= 1 THEN 'WARNING' ELSE 'STABLE' END,
  'Current overall status',
  CASE WHEN anomaly_count >= 3 THEN 'red' WHEN anomaly_count >= 1 THEN 'orange' ELSE 'green' END
FROM latest"""
)

_NEXT_BY_HOSPITAL = r""",
nexted AS (
  SELECT *, lead(visit_datetime) OVER (PARTITION BY hospital_id ORDER BY visit_datetime, visit_id) AS next_datetime,
    row_number() OVER (PARTITION BY hospital_id ORDER BY visit_datetime, visit_id) - 1 AS sp
  FROM series
),
span_rows AS (
  SELECT 'wait' AS tier, * FROM nexted WHERE rolling_avg_wait_time > 120.0::DOUBLE AND next_datetime IS NOT NULL
  UNION ALL
  SELECT 'satisfaction_warning', * FROM nexted
  WHERE rolling_avg_satisfaction < 2.8::DOUBLE AND next_datetime IS NOT NULL
  UNION ALL
  SELECT 'satisfaction_critical', * FROM nexted
  WHERE rolling_avg_satisfaction < 2.5::DOUBLE AND next_datetime IS NOT NULL
),
islands AS (
  SELECT *, sp - row_number() OVER (PARTITION BY hospital_id, tier ORDER BY sp) AS island FROM span_rows
),
periods AS (
  SELECT hospital_id, tier, arg_min(visit_id, sp) AS first_visit_id, arg_max(visit_id, sp) AS last_visit_id,
    min(visit_datetime) AS period_start, arg_max(next_datetime, sp) AS period_end, count(*) AS spans
  FROM islands GROUP BY hospital_id, tier, island
)"""

ALERT_PERIODS_BY_HOSPITAL_SQL = (
    "WITH " + SCORED_VISITS_BY_HOSPITAL_CTE + _NEXT_BY_HOSPITAL + r"""
SELECT * FROM periods"""
)

HOSPITAL_ALERT_RANKING_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + _NEXT_BY_HOSPITAL
    + r""",
per AS (
  SELECT hospital_id, count(*) AS periods,
    sum(epoch_us(period_end) - epoch_us(period_start)) / 1e6 AS alert_seconds
  FROM periods WHERE tier = 'wait' GROUP BY 1
)
SELECT row_number() OVER (ORDER BY alert_seconds DESC, per.hospital_id) AS alert_rank, per.hospital_id,
  regexp_replace(h.hospital_name, '^\s+|\s+$', '', 'g') AS hospital_name, periods, alert_seconds::DOUBLE AS alert_seconds
FROM per LEFT JOIN hospitals h ON h.hospital_id = per.hospital_id
ORDER BY alert_rank LIMIT 10"""
)

STATE_OVERVIEW_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + r""",
agg AS (SELECT hospital_id,"""
    + _ASSESSMENT_AGGS
    + r"""
  FROM scored GROUP BY hospital_id),
verdicts AS (SELECT"""
    + _VERDICT
    + r"""
  FROM agg)
SELECT s.system_state, count(v.system_state) AS hospitals
FROM (VALUES ('STABLE'), ('WARNING'), ('CRITICAL')) s(system_state)
LEFT JOIN verdicts v ON v.system_state = s.system_state
GROUP BY 1"""
)

REGION_ASSESSMENT_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + r""",
agg AS (SELECT h.region, count(DISTINCT s.hospital_id) AS hospitals, count(*) AS visits,"""
    + _ASSESSMENT_AGGS
    + r"""
  FROM scored s LEFT JOIN hospitals h ON h.hospital_id = s.hospital_id GROUP BY h.region)
SELECT region, hospitals, visits, """
    + _ASSESSMENT_COLUMNS
    + ","
    + _VERDICT
    + r"""
FROM agg"""
)

HOSPITAL_DAILY_ASSESSMENT_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + r""",
agg AS (SELECT hospital_id, CAST(visit_datetime AS DATE) AS visit_day, count(*) AS visits,"""
    + _ASSESSMENT_AGGS
    + r"""
  FROM scored WHERE visit_datetime IS NOT NULL GROUP BY 1, 2)
SELECT hospital_id, visit_day, visits, """
    + _ASSESSMENT_COLUMNS
    + ","
    + _VERDICT
    + r"""
FROM agg"""
)

RUN_COUNTS_VISITS_CTE = SCORED_VISITS_CTE

VISIT_QUALITY_REPORT_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r""",
delivered AS (SELECT hospital_id, count(*) AS delivered_rows FROM ed_visits GROUP BY 1),
q AS (
  SELECT hospital_id, count(*) AS visits,
    count(*) FILTER (WHERE visit_datetime IS NULL) AS unparsed_dates,
    count(*) FILTER (WHERE wait_min IS NULL) AS null_wait,
    count(*) FILTER (WHERE wait_min < 0) AS negative_wait,
    count(*) FILTER (WHERE satisfaction IS NULL) AS null_satisfaction,
    count(*) FILTER (WHERE outcome IS NULL) AS null_outcome,
    count(*) FILTER (WHERE outcome IS NOT NULL
      AND outcome NOT IN ('Discharged', 'Admitted', 'Transferred', 'Left Without Being Seen')) AS noncanonical_outcome,
    count(*) FILTER (WHERE ingested_at > visit_datetime + INTERVAL 24 HOUR) AS late_visits
  FROM parsed GROUP BY 1
)
SELECT q.hospital_id, delivered_rows, visits, delivered_rows - visits AS repeated_rows, unparsed_dates, null_wait,
  negative_wait, null_satisfaction, null_outcome, noncanonical_outcome, late_visits
FROM q JOIN delivered d ON d.hospital_id = q.hospital_id"""
)

ASSESSMENT_SINK_SQL = VISIT_ASSESSMENT_SQL

SERIES_SINK_SQL = (
    "WITH "
    + SCORED_VISITS_CTE
    + r"""
SELECT row_number() OVER (ORDER BY visit_datetime, visit_id) - 1 AS row_pos, visit_id, visit_datetime,
  rolling_avg_wait_time, rolling_avg_satisfaction, rolling_left_without_being_seen_rate,
  rolling_avg_nurse_patient_ratio, anomaly_count, system_state_row
FROM series"""
)

VISIT_MONITORING_RUN_SQL = VISIT_ASSESSMENT_SQL

VISIT_SCAN_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r"""
SELECT visit_id, hospital_id, patient_id, visit_date, urgency, outcome, wait_min, satisfaction, nurse_ratio,
  triage_min, chief_complaint, ingested_at, visit_datetime
FROM parsed"""
)

VISIT_MERGE_SQL = r"""
SELECT visit_id, hospital_id, patient_id, visit_date, urgency, outcome, wait_min, satisfaction, nurse_ratio,
  triage_min, chief_complaint, ingested_at
FROM (SELECT DISTINCT * FROM ed_visits)
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY ingested_at DESC) = 1"""

# Hourly windows of visit time per hospital; a visit counts if it arrived by window end + 2 h.
LIVE_VISIT_COUNTS_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r"""
SELECT hospital_id, date_trunc('hour', visit_datetime) AS window_start,
  date_trunc('hour', visit_datetime) + INTERVAL 1 HOUR AS window_end, count(*) AS visits,
  count(*) FILTER (WHERE left_without_being_seen_flag = 1) AS lwbs_visits, avg(wait_min) AS avg_wait_min
FROM flagged
WHERE visit_datetime IS NOT NULL AND ingested_at <= date_trunc('hour', visit_datetime) + INTERVAL 3 HOUR
GROUP BY 1, 2"""
)

LIVE_VISIT_ALERTS_SQL = (
    "WITH " + SCORED_VISITS_BY_HOSPITAL_CTE + r"""
SELECT visit_id, hospital_id, visit_datetime, anomaly_count, system_state_row FROM scored WHERE anomaly_count > 0"""
)
