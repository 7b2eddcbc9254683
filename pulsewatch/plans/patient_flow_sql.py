"""Reference SQL (DuckDB dialect) stating what the patient-flow jobs return."""

from pulsewatch.plans.ed_sql import ALERT_PERIODS_BY_HOSPITAL_SQL, PARSED_VISITS_CTE, SCORED_VISITS_BY_HOSPITAL_CTE

ALERT_IMPACT_BY_HOSPITAL_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + ",\nalerts AS ("
    + ALERT_PERIODS_BY_HOSPITAL_SQL
    + r"""),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM alerts a WHERE a.tier = 'wait' AND a.hospital_id = v.hospital_id
    AND a.period_start <= v.visit_datetime AND v.visit_datetime < a.period_end) AS in_alert
  FROM flagged v WHERE visit_datetime IS NOT NULL
)
SELECT hospital_id, in_alert, count(*) AS visits, avg(wait_min) AS avg_wait_min, avg(satisfaction) AS avg_satisfaction,
  avg(nurse_ratio) AS avg_nurse_ratio, avg(left_without_being_seen_flag) AS lwbs_rate
FROM judged GROUP BY ALL"""
)

PATIENTS_WAITING_PEAK_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r""",
w AS (
  SELECT hospital_id, visit_datetime AS a, visit_datetime + to_minutes(wait_min) AS b
  FROM parsed WHERE visit_datetime IS NOT NULL AND wait_min BETWEEN 1 AND 1440
),
d AS (
  SELECT hospital_id, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day, a, b FROM w
),
parts AS (
  SELECT hospital_id, day::DATE AS waiting_day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b
  FROM d WHERE greatest(a, day) < least(b, day + INTERVAL 1 DAY)
),
moments AS (SELECT DISTINCT hospital_id, waiting_day, a AS t FROM parts),
counted AS (
  SELECT m.hospital_id, m.waiting_day, m.t, count(*) AS n
  FROM moments m JOIN parts p ON p.hospital_id = m.hospital_id AND p.waiting_day = m.waiting_day AND p.a <= m.t AND m.t < p.b
  GROUP BY ALL
),
peaks AS (
  SELECT hospital_id, waiting_day, n, t FROM counted
  QUALIFY row_number() OVER (PARTITION BY hospital_id, waiting_day ORDER BY n DESC, t) = 1
),
spent AS (SELECT hospital_id, waiting_day, sum(epoch_us(b) - epoch_us(a)) / 60e6 AS m FROM parts GROUP BY ALL)
SELECT hospital_id, waiting_day, n AS peak_waiting, t AS peak_at, m::DOUBLE AS waiting_minutes
FROM peaks JOIN spent USING (hospital_id, waiting_day)"""
)

LEFT_UNSEEN_CURVE_SQL = r"""
WITH v AS (
  SELECT urgency, wait_min, outcome = 'Left Without Being Seen' AS gone FROM (SELECT DISTINCT * FROM ed_visits)
  WHERE outcome IS NOT NULL AND wait_min >= 0
),
m AS (SELECT urgency, wait_min, count(*) AS n, count(*) FILTER (WHERE gone) AS left_unseen FROM v GROUP BY ALL),
r AS (SELECT *, (sum(n) OVER (PARTITION BY urgency ORDER BY wait_min DESC))::BIGINT AS at_risk FROM m)
SELECT urgency, wait_min, at_risk, left_unseen,
  1 - product(1 - left_unseen / at_risk) OVER (PARTITION BY urgency ORDER BY wait_min) AS chance_left
FROM r"""

RETURN_VISIT_EPISODES_SQL = (
    "WITH "
    + PARSED_VISITS_CTE
    + r""",
v AS (
  SELECT *, coalesce(visit_datetime <= lag(visit_datetime) OVER w + INTERVAL 72 HOUR, false) AS soon
  FROM flagged WHERE visit_datetime IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY visit_datetime, visit_id)
),
e AS (
  SELECT *, sum((NOT soon)::INT) OVER (PARTITION BY patient_id ORDER BY visit_datetime, visit_id) AS episode FROM v
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, episode ORDER BY visit_datetime DESC, visit_id DESC) = 1 AS is_last FROM e
)
SELECT patient_id, arg_min(visit_id, (visit_datetime, visit_id)) AS first_visit_id,
  arg_min(hospital_id, (visit_datetime, visit_id)) AS first_hospital_id, min(visit_datetime) AS episode_start,
  max(visit_datetime) AS episode_end, count(*) AS visits, count(DISTINCT hospital_id) AS hospitals,
  bool_or(coalesce(left_without_being_seen_flag = 1, false) AND NOT is_last) AS returned_after_leaving
FROM f GROUP BY patient_id, episode HAVING count(*) > 1"""
)

ALERT_LIMIT_REVIEW_SQL = (
    "WITH "
    + SCORED_VISITS_BY_HOSPITAL_CTE
    + r""",
limits(wait_limit) AS (VALUES (60.0::DOUBLE), (80.0), (100.0), (120.0), (140.0), (160.0), (180.0)),
following AS (
  SELECT *, lead(visit_datetime) OVER w AS next_datetime, row_number() OVER w AS sp
  FROM series WINDOW w AS (PARTITION BY hospital_id ORDER BY visit_datetime, visit_id)
),
alerting AS (
  SELECT *, sp - row_number() OVER (PARTITION BY hospital_id, wait_limit ORDER BY sp) AS island
  FROM following JOIN limits ON rolling_avg_wait_time > wait_limit WHERE next_datetime IS NOT NULL
),
alerts AS (
  SELECT hospital_id, wait_limit, min(visit_datetime) AS a, max(next_datetime) AS b FROM alerting GROUP BY hospital_id, wait_limit, island
),
spent AS (
  SELECT hospital_id, wait_limit, count(*) AS n, sum(epoch_us(b) - epoch_us(a)) / 60e6 AS minutes FROM alerts GROUP BY ALL
),
caught AS (
  SELECT hospital_id, wait_limit, count(DISTINCT visit_id) AS n FROM alerts JOIN flagged v USING (hospital_id)
  WHERE v.left_without_being_seen_flag = 1 AND a <= v.visit_datetime AND v.visit_datetime < b GROUP BY ALL
)
SELECT hospital_id, wait_limit, coalesce(spent.n, 0) AS alert_periods, coalesce(minutes, 0)::DOUBLE AS alert_minutes, coalesce(caught.n, 0) AS lwbs_in_alert
FROM (SELECT DISTINCT hospital_id FROM series) CROSS JOIN limits
LEFT JOIN spent USING (hospital_id, wait_limit) LEFT JOIN caught USING (hospital_id, wait_limit)"""
)
