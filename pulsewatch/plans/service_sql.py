"""Reference SQL (DuckDB dialect) stating what the service-metrics jobs return.

Each constant is a complete query over the view ``service_metrics``; they serve as tests
of the Spark jobs in ``service_jobs``.
"""

# Distinct samples with unguarded ratios: x / 0 is +-Infinity and 0 / 0 is NaN.
SAMPLES_CTE = r"""
samples AS (
  SELECT *, lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS service_name,
    CASE WHEN requests = 0 THEN errors::DOUBLE * 'Infinity'::DOUBLE ELSE errors::DOUBLE / requests END AS error_rate,
    CASE WHEN requests = 0 THEN total_latency_ms::DOUBLE * 'Infinity'::DOUBLE
         ELSE total_latency_ms::DOUBLE / requests END AS avg_latency_ms,
    CASE WHEN errors > 0 THEN requests::DOUBLE / errors END AS requests_per_error
  FROM (SELECT DISTINCT * FROM service_metrics)
)"""

_VERDICT = r"""
  CASE WHEN avg_error_rate > 0.05::DOUBLE OR avg_latency_ms > 40.0::DOUBLE THEN 'DEGRADED' ELSE 'STABLE' END
    AS system_state"""

SERVICE_ASSESSMENT_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r""",
agg AS (SELECT avg(requests) AS avg_requests, avg(errors) AS avg_errors, avg(error_rate) AS avg_error_rate,
  avg(avg_latency_ms) AS avg_latency_ms FROM samples)
SELECT *,"""
    + _VERDICT
    + " FROM agg"
)

SERVICE_ASSESSMENT_EXTENDED_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r""",
agg AS (SELECT avg(requests) AS avg_requests, avg(errors) AS avg_errors, avg(error_rate) AS avg_error_rate,
  avg(avg_latency_ms) AS avg_latency_ms, avg(requests_per_error) AS avg_requests_per_error FROM samples)
SELECT *,"""
    + _VERDICT
    + " FROM agg"
)

SERVICE_ASSESSMENT_BY_SERVICE_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r""",
agg AS (SELECT service_name AS service, count(*) AS samples, avg(requests) AS avg_requests,
  avg(errors) AS avg_errors, avg(error_rate) AS avg_error_rate, avg(avg_latency_ms) AS avg_latency_ms,
  avg(requests_per_error) AS avg_requests_per_error FROM samples GROUP BY 1)
SELECT *,"""
    + _VERDICT
    + " FROM agg"
)

SERVICE_ASSESSMENT_BY_HOST_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r""",
agg AS (SELECT host, min(service_name) AS service, count(*) AS samples, avg(requests) AS avg_requests,
  avg(errors) AS avg_errors, avg(error_rate) AS avg_error_rate, avg(avg_latency_ms) AS avg_latency_ms
  FROM samples GROUP BY 1)
SELECT *,"""
    + _VERDICT
    + " FROM agg"
)

SERVICE_ASSESSMENT_DAILY_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r""",
agg AS (SELECT service_name AS service, CAST(observed_at AS DATE) AS obs_day, count(*) AS samples,
  avg(requests) AS avg_requests, avg(errors) AS avg_errors, avg(error_rate) AS avg_error_rate,
  avg(avg_latency_ms) AS avg_latency_ms FROM samples GROUP BY 1, 2)
SELECT *,"""
    + _VERDICT
    + " FROM agg"
)

SERVICE_SIGNALS_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r"""
SELECT sample_id, service_name AS service, host, observed_at, error_rate, avg_latency_ms, requests_per_error
FROM samples"""
)

SERVICE_ANOMALIES_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r"""
SELECT sample_id, service_name AS service, host, observed_at, requests, errors, total_latency_ms, error_rate,
  avg_latency_ms
FROM samples WHERE error_rate > 0.05::DOUBLE OR avg_latency_ms > 40.0::DOUBLE"""
)

SERVICE_ANOMALY_REASONS_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r""",
r AS (
  SELECT sample_id,
    list_filter([CASE WHEN error_rate > 0.05::DOUBLE THEN 'error_rate' END,
                 CASE WHEN avg_latency_ms > 40.0::DOUBLE THEN 'latency' END], lambda x: x IS NOT NULL) AS reasons
  FROM samples WHERE error_rate > 0.05::DOUBLE OR avg_latency_ms > 40.0::DOUBLE
)
SELECT sample_id, reasons, len(reasons)::BIGINT AS anomaly_count FROM r"""
)

SERVICE_THROUGHPUT_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r"""
SELECT service_name AS service, date_trunc('hour', observed_at) AS obs_hour, count(*) AS samples,
  count(DISTINCT host) AS hosts, coalesce(sum(requests), 0)::BIGINT AS requests,
  coalesce(sum(requests), 0)::BIGINT / 60.0::DOUBLE AS requests_per_minute
FROM samples GROUP BY 1, 2"""
)

SERVICE_DRIFT_SQL = r"""
WITH s AS (
  SELECT lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS service,
    observed_at < TIMESTAMP '2025-10-01 00:00:00' AS base,
    requests::DOUBLE AS requests,
    CASE WHEN requests <> 0 THEN errors::DOUBLE / requests END AS error_rate,
    CASE WHEN requests <> 0 THEN total_latency_ms::DOUBLE / requests END AS avg_latency_ms
  FROM (SELECT DISTINCT * FROM service_metrics)
),
long AS (UNPIVOT s ON requests, error_rate, avg_latency_ms INTO NAME metric VALUE v),
m AS (
  SELECT g.service, k.metric,
    avg(CASE WHEN l.base THEN l.v END) AS baseline_mean,
    avg(CASE WHEN NOT l.base THEN l.v END) AS current_mean
  FROM (SELECT DISTINCT service FROM s) g
  CROSS JOIN (VALUES ('requests'), ('error_rate'), ('avg_latency_ms')) k(metric)
  LEFT JOIN long l ON l.service = g.service AND l.metric = k.metric
  GROUP BY 1, 2
)
SELECT service, metric, baseline_mean, current_mean, current_mean - baseline_mean AS difference,
  CASE WHEN baseline_mean <> 0 THEN (current_mean - baseline_mean) / baseline_mean END AS relative_change,
  coalesce(abs(CASE WHEN baseline_mean <> 0 THEN (current_mean - baseline_mean) / baseline_mean END) > 0.2,
           false) AS drifted
FROM m"""

SERVICE_ROLLING_SIGNALS_SQL = r"""
WITH s AS (
  SELECT *,
    CASE WHEN requests <> 0 THEN errors::DOUBLE / requests END AS er,
    CASE WHEN requests <> 0 THEN total_latency_ms::DOUBLE / requests END AS lat
  FROM (SELECT DISTINCT * FROM service_metrics)
),
r AS (
  SELECT sample_id, host, observed_at,
    CASE WHEN count(er) OVER w >= 10 THEN avg(er) OVER w END AS rolling_error_rate,
    CASE WHEN count(lat) OVER w >= 10 THEN avg(lat) OVER w END AS rolling_latency_ms
  FROM s
  WINDOW w AS (PARTITION BY host ORDER BY observed_at, sample_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT *, rolling_error_rate > 0.05::DOUBLE AS error_rate_anomaly, rolling_latency_ms > 40.0::DOUBLE AS latency_anomaly
FROM r"""

_ROLLING_STATES = r"""
s AS (
  SELECT *, lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS svc,
    CASE WHEN requests <> 0 THEN errors::DOUBLE / requests END AS er,
    CASE WHEN requests <> 0 THEN total_latency_ms::DOUBLE / requests END AS lat
  FROM (SELECT DISTINCT * FROM service_metrics)
),
r AS (
  SELECT sample_id, svc, observed_at,
    CASE WHEN count(er) OVER w >= 10 THEN avg(er) OVER w END AS rolling_error_rate,
    CASE WHEN count(lat) OVER w >= 10 THEN avg(lat) OVER w END AS rolling_latency_ms,
    lead(observed_at) OVER (PARTITION BY svc ORDER BY observed_at, sample_id) AS next_at,
    row_number() OVER (PARTITION BY svc ORDER BY observed_at, sample_id) AS n
  FROM s
  WINDOW w AS (PARTITION BY svc ORDER BY observed_at, sample_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
states AS (
  SELECT *, CASE WHEN rolling_error_rate > 0.05::DOUBLE OR rolling_latency_ms > 40.0::DOUBLE THEN 'DEGRADED' ELSE 'STABLE' END
    AS system_state
  FROM r
)"""

SERVICE_ROLLING_ASSESSMENT_SQL = (
    "WITH "
    + _ROLLING_STATES
    + r""",
spans AS (
  SELECT *, n - row_number() OVER (PARTITION BY svc ORDER BY n) AS run FROM states
  WHERE system_state = 'DEGRADED' AND next_at IS NOT NULL
),
alerts AS (
  SELECT svc, run, arg_min(sample_id, n) AS alert_id, min(observed_at) AS alert_start, max(next_at) AS alert_end FROM spans GROUP BY ALL
)
SELECT t.sample_id, t.svc AS service, t.observed_at, t.rolling_error_rate, t.rolling_latency_ms, t.system_state,
  a.alert_id, a.alert_start, a.alert_end
FROM states t LEFT JOIN spans p ON p.sample_id = t.sample_id LEFT JOIN alerts a ON a.svc = p.svc AND a.run = p.run"""
)

SERVICE_INCIDENTS_SQL = f"""
WITH periods AS (
  SELECT s.service, s.alert_id, s.alert_start AS a, s.alert_end AS b, coalesce(sum(m.errors), 0) AS errors
  FROM ({SERVICE_ROLLING_ASSESSMENT_SQL}) s JOIN (SELECT DISTINCT sample_id, errors FROM service_metrics) m USING (sample_id)
  WHERE s.alert_id IS NOT NULL GROUP BY ALL
),
marked AS (
  SELECT *, coalesce(a > max(b) OVER (ORDER BY a, alert_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh FROM periods
),
numbered AS (SELECT *, sum(fresh::INT) OVER (ORDER BY a, alert_id) AS incident FROM marked)
SELECT min(a) AS incident_start, max(b) AS incident_end, arg_min(service, (a, service)) AS first_service,
  list(DISTINCT service ORDER BY service) AS services, count(*) AS alert_periods, sum(errors)::BIGINT AS failed_requests
FROM numbered GROUP BY incident"""

EDGE_ORIGIN_CONTEXT_SQL = (
    "WITH "
    + _ROLLING_STATES
    + r""",
latest AS (SELECT svc, observed_at, arg_max(system_state, n) AS system_state FROM states GROUP BY ALL),
edge AS (
  SELECT DISTINCT sample_id, host, observed_at FROM edge_metrics
  WHERE CASE WHEN requests = 0 THEN errors >= 0 ELSE errors::DOUBLE / requests > 0.05::DOUBLE END
    OR CASE WHEN requests = 0 THEN total_latency_ms >= 0 ELSE total_latency_ms::DOUBLE / requests > 40.0::DOUBLE END
),
pairs AS (SELECT e.*, v.svc FROM edge e CROSS JOIN (SELECT DISTINCT svc FROM latest) v),
known AS (
  SELECT p.sample_id, p.svc, l.system_state FROM pairs p ASOF LEFT JOIN latest l ON l.svc = p.svc AND l.observed_at <= p.observed_at
)
SELECT e.sample_id, e.host, e.observed_at,
  coalesce((SELECT list(k.svc ORDER BY k.svc) FROM known k WHERE k.sample_id = e.sample_id AND k.system_state = 'DEGRADED'), []) AS degraded_services
FROM edge e"""
)

METRICS_QUALITY_REPORT_SQL = r"""
WITH d AS (
  SELECT lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS service, count(*) AS delivered_rows
  FROM service_metrics GROUP BY 1
),
s AS (SELECT DISTINCT * FROM service_metrics),
q AS (
  SELECT lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS service, count(*) AS samples,
    count(*) FILTER (WHERE requests = 0) AS idle_samples,
    count(*) FILTER (WHERE requests IS NULL) AS null_requests,
    count(*) FILTER (WHERE errors IS NULL) AS null_errors,
    count(*) FILTER (WHERE total_latency_ms IS NULL) AS null_latency,
    count(*) FILTER (WHERE errors > requests) AS errors_above_requests,
    count(*) FILTER (WHERE total_latency_ms < 0) AS negative_latency,
    count(*) FILTER (WHERE received_at > observed_at + INTERVAL 1 HOUR) AS late_samples
  FROM s GROUP BY 1
),
c AS (
  SELECT service, count(*) AS conflicting_intervals FROM (
    SELECT lower(regexp_replace(service, '^\s+|\s+$', '', 'g')) AS service, host, observed_at
    FROM s GROUP BY 1, 2, 3 HAVING count(DISTINCT sample_id) > 1
  ) GROUP BY 1
)
SELECT q.service, delivered_rows, samples, delivered_rows - samples AS repeated_rows,
  coalesce(conflicting_intervals, 0) AS conflicting_intervals, idle_samples, null_requests, null_errors,
  null_latency, errors_above_requests, negative_latency, late_samples
FROM q JOIN d ON d.service = q.service LEFT JOIN c ON c.service = q.service"""

RUN_COUNTS_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(visit_date, '^\s+|\s+$', '', 'g'),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN try_cast(regexp_replace(visit_date, '^\s+|\s+$', '', 'g') AS TIMESTAMP)
    END AS visit_datetime,
    CAST(outcome = 'Left Without Being Seen' AS BIGINT) AS lwbs
  FROM (SELECT DISTINCT * FROM ed_visits)
),
rolled AS (
  SELECT
    CASE WHEN count(wait_min) OVER w >= 10 THEN avg(wait_min) OVER w END > 120.0::DOUBLE AS a1,
    CASE WHEN count(satisfaction) OVER w >= 10 THEN avg(satisfaction) OVER w END < 2.5::DOUBLE AS a2,
    CASE WHEN count(lwbs) OVER w >= 10 THEN avg(lwbs) OVER w END > 0.08::DOUBLE AS a3,
    CASE WHEN count(nurse_ratio) OVER w >= 10 THEN avg(nurse_ratio) OVER w END < 3.0::DOUBLE AS a4
  FROM parsed
  WINDOW w AS (ORDER BY visit_datetime ASC NULLS FIRST, visit_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
samples AS (
  SELECT CASE WHEN requests = 0 THEN errors::DOUBLE * 'Infinity'::DOUBLE ELSE errors::DOUBLE / requests END AS er,
    CASE WHEN requests = 0 THEN total_latency_ms::DOUBLE * 'Infinity'::DOUBLE
         ELSE total_latency_ms::DOUBLE / requests END AS lat
  FROM (SELECT DISTINCT * FROM service_metrics)
)
SELECT
  (SELECT count(*) FROM ed_visits) AS visit_rows,
  (SELECT count(*) FROM parsed) AS visits,
  (SELECT count(*) FROM rolled WHERE a1::INT + a2::INT + a3::INT + a4::INT > 0) AS anomalous_visits,
  (SELECT count(*) FROM service_metrics) AS metric_rows,
  (SELECT count(*) FROM samples) AS samples,
  (SELECT count(*) FROM samples WHERE er > 0.05::DOUBLE OR lat > 40.0::DOUBLE) AS anomalous_samples"""

METRICS_SCAN_SQL = r"""
SELECT sample_id, service, host, observed_at, requests, errors, total_latency_ms, received_at
FROM (SELECT DISTINCT * FROM service_metrics)"""

METRICS_INTERVAL_MERGE_SQL = r"""
SELECT sample_id, service, host, observed_at, requests, errors, total_latency_ms, received_at
FROM (SELECT DISTINCT * FROM service_metrics)
QUALIFY row_number() OVER (PARTITION BY host, observed_at ORDER BY received_at DESC, sample_id DESC) = 1"""

# Five-minute windows aligned to the hour; a sample counts if it arrived by window end + 10 min.
LIVE_SERVICE_WINDOWS_SQL = (
    "WITH "
    + SAMPLES_CTE
    + r""",
w AS (
  SELECT *, date_trunc('hour', observed_at)
      + to_minutes(CAST(floor(minute(observed_at) / 5) * 5 AS BIGINT)) AS window_start
  FROM samples
),
agg AS (
  SELECT service_name AS service, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS samples,
    avg(error_rate) AS avg_error_rate, avg(avg_latency_ms) AS avg_latency_ms
  FROM w WHERE received_at <= window_start + INTERVAL 15 MINUTE
  GROUP BY 1, 2
)
SELECT *,"""
    + _VERDICT
    + " FROM agg"
)

HOST_REPORTING_GAPS_SQL = r"""
WITH t AS (SELECT DISTINCT host, observed_at FROM service_metrics),
steps AS (
  SELECT host, observed_at AS gap_start, lead(observed_at) OVER (PARTITION BY host ORDER BY observed_at) AS gap_end
  FROM t
),
d AS (SELECT *, date_diff('second', gap_start, gap_end) AS s FROM steps WHERE gap_end IS NOT NULL),
spacing AS (
  SELECT host, arg_max(s, (n, -s)) AS spacing_seconds
  FROM (SELECT host, s, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1
)
SELECT d.host, gap_start, gap_end, spacing_seconds::BIGINT AS spacing_seconds,
  CAST(round(s / spacing_seconds) - 1 AS BIGINT) AS missed_reports
FROM d JOIN spacing USING (host)
WHERE s > 1.5 * spacing_seconds"""


HOST_FAILURE_STATE_SQL = r"""
WITH t AS (SELECT DISTINCT * FROM service_metrics UNION ALL SELECT DISTINCT * FROM edge_metrics),
d AS (
  SELECT host, date_diff('second', observed_at, lead(observed_at) OVER (PARTITION BY host ORDER BY observed_at)) AS s
  FROM (SELECT DISTINCT host, observed_at FROM t)
),
spacing AS (
  SELECT host, arg_max(s, (n, -s)) AS spacing_seconds
  FROM (SELECT host, s, count(*) AS n FROM d WHERE s IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
r AS (
  SELECT host, observed_at,
    CASE WHEN requests = 0 THEN CASE WHEN errors = 0 THEN 'nan'::DOUBLE WHEN errors > 0 THEN 'inf'::DOUBLE END ELSE errors / requests END AS e,
    CASE WHEN requests = 0 THEN CASE WHEN total_latency_ms = 0 THEN 'nan'::DOUBLE WHEN total_latency_ms > 0 THEN 'inf'::DOUBLE END
      ELSE total_latency_ms / requests END AS l
  FROM t
),
h AS (SELECT host, max(observed_at) AS last_report_at, avg(e) AS e, avg(l) AS l FROM r GROUP BY 1),
x AS (
  SELECT host, last_report_at, spacing_seconds::DOUBLE AS spacing_seconds, e, l,
    date_diff('second', last_report_at, (SELECT max(observed_at) FROM t))::DOUBLE AS silent_seconds
  FROM h LEFT JOIN spacing USING (host)
)
SELECT host, last_report_at, spacing_seconds, silent_seconds,
  CASE WHEN silent_seconds > 1.5 * spacing_seconds THEN 'FAILURE' WHEN e > 0.05 OR l > 40 THEN 'DEGRADED' ELSE 'STABLE' END AS system_state
FROM x"""

SERVICE_REQUEST_DROPS_SQL = r"""
WITH s AS (
  SELECT lower(trim(service)) AS service, date_trunc('hour', observed_at) AS obs_hour, requests
  FROM (SELECT DISTINCT * FROM service_metrics) WHERE requests IS NOT NULL
),
h AS (SELECT service, obs_hour, sum(requests) AS r, count(*) AS n FROM s GROUP BY 1, 2)
SELECT a.service, a.obs_hour, any_value(a.r / a.n) AS avg_requests, sum(b.r) / sum(b.n) AS usual_requests
FROM h a JOIN h b ON a.service = b.service AND b.obs_hour IN (SELECT a.obs_hour - to_days(d::INTEGER) FROM range(1, 8) t(d))
GROUP BY 1, 2 HAVING any_value(a.r / a.n) < 0.5 * sum(b.r) / sum(b.n)"""

SERVICE_MONITORING_RUN_SQL = f"""
WITH verdicts AS ({SERVICE_ASSESSMENT_BY_SERVICE_SQL}),
anomalies AS (SELECT service, count(*) AS n FROM ({SERVICE_ANOMALIES_SQL}) GROUP BY service),
alerts AS (SELECT service, count(DISTINCT alert_id) AS n FROM ({SERVICE_ROLLING_ASSESSMENT_SQL}) GROUP BY service),
moved AS (SELECT service, list(metric ORDER BY metric) AS metrics FROM ({SERVICE_DRIFT_SQL}) WHERE drifted GROUP BY service)
SELECT v.service, v.samples, coalesce(a.n, 0) AS anomalous_samples, coalesce(p.n, 0) AS alert_periods,
  coalesce(m.metrics, []) AS drifted_metrics, v.system_state
FROM verdicts v
LEFT JOIN anomalies a ON a.service IS NOT DISTINCT FROM v.service
LEFT JOIN alerts p ON p.service IS NOT DISTINCT FROM v.service
LEFT JOIN moved m ON m.service IS NOT DISTINCT FROM v.service
"""
