"""Reference SQL for DuckDB stating what several jobs return.

Each constant is a complete query over the stored tables registered as views
under their own names (``landed_readings``, ``landing_files``, ``turbines``).
Tests run them on DuckDB and compare with the Spark jobs.  They are written
for clarity, not speed, and share the typing rule through common table
expressions.
"""

from __future__ import annotations

_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_INT = r"[+-]?[0-9]+"
_DBL = r"(?i)([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?)"


def _s(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _typed_cte(source: str, sfx: str = "") -> str:
    return f"""typed{sfx} AS (
  SELECT r.*,
    CASE WHEN regexp_full_match({_s('r.timestamp')}, '{_TS}')
         THEN try_cast(replace({_s('r.timestamp')}, 'T', ' ') AS TIMESTAMP) END AS timestamp_typed,
    CASE WHEN regexp_full_match({_s('r.turbine_id')}, '{_INT}')
         THEN try_cast({_s('r.turbine_id')} AS INTEGER) END AS turbine_id_typed,
    CASE WHEN regexp_full_match({_s('r.wind_speed')}, '{_DBL}')
         THEN try_cast({_s('r.wind_speed')} AS DOUBLE) END AS wind_speed_typed,
    CASE WHEN regexp_full_match({_s('r.wind_direction')}, '{_INT}')
         THEN try_cast({_s('r.wind_direction')} AS INTEGER) END AS wind_direction_typed,
    CASE WHEN regexp_full_match({_s('r.power_output')}, '{_DBL}')
         THEN try_cast({_s('r.power_output')} AS DOUBLE) END AS power_output_typed
  FROM {source} r)"""


def _cleansed_cte(source: str, sfx: str = "") -> str:
    return f"""{_typed_cte(source, sfx)},
cleansed{sfx} AS (
  SELECT timestamp_typed AS timestamp, turbine_id_typed AS turbine_id,
         wind_speed_typed AS wind_speed, wind_direction_typed AS wind_direction,
         power_output_typed AS power_output, _ingested_at, _source_file
  FROM typed{sfx}
  WHERE timestamp_typed IS NOT NULL AND turbine_id_typed IS NOT NULL
    AND wind_speed_typed IS NOT NULL AND wind_direction_typed IS NOT NULL
    AND power_output_typed IS NOT NULL)"""


_IN_BOUNDS = (
    "coalesce(wind_direction BETWEEN 0 AND 360, false) AND coalesce(wind_speed >= 0, false)"
    " AND coalesce(power_output >= 0, false)"
)


def _survivors_cte(source: str, sfx: str = "") -> str:
    return f"""{_cleansed_cte(source, sfx)},
ranked{sfx} AS (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp, turbine_id
    ORDER BY CASE WHEN {_IN_BOUNDS} THEN 0 ELSE 1 END, _ingested_at, _source_file,
             wind_speed, wind_direction, power_output) AS rn
  FROM cleansed{sfx}),
survivors{sfx} AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
         CAST(timestamp AS DATE) AS date
  FROM ranked{sfx} WHERE rn = 1)"""


def _scored_cte(source: str, sfx: str = "") -> str:
    return f"""{_survivors_cte(source, sfx)},
scored{sfx} AS (
  SELECT *,
    avg(power_output) OVER (PARTITION BY turbine_id, date) AS baseline_mean,
    (power_output - avg(power_output) OVER (PARTITION BY turbine_id, date))
      / nullif(stddev_samp(power_output) OVER (PARTITION BY turbine_id, date), 0) AS deviation_sigmas
  FROM survivors{sfx}),
validated{sfx} AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
         deviation_sigmas, coalesce(abs(deviation_sigmas) > 2.0, false) AS is_anomaly,
         date, baseline_mean
  FROM scored{sfx} WHERE {_IN_BOUNDS})"""


TYPED_CTE = _typed_cte("landed_readings")
CLEANSED_CTE = _cleansed_cte("landed_readings")
SURVIVORS_CTE = _survivors_cte("landed_readings")
SCORED_CTE = _scored_cte("landed_readings")

CLEANSED_READINGS_SQL = f"WITH {CLEANSED_CTE} SELECT * FROM cleansed"

CAST_QUARANTINE_SQL = f"""WITH {TYPED_CTE}
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output,
  concat_ws(',',
    CASE WHEN timestamp_typed IS NULL AND timestamp IS NOT NULL THEN 'timestamp' END,
    CASE WHEN turbine_id_typed IS NULL AND turbine_id IS NOT NULL THEN 'turbine_id' END,
    CASE WHEN wind_speed_typed IS NULL AND wind_speed IS NOT NULL THEN 'wind_speed' END,
    CASE WHEN wind_direction_typed IS NULL AND wind_direction IS NOT NULL THEN 'wind_direction' END,
    CASE WHEN power_output_typed IS NULL AND power_output IS NOT NULL THEN 'power_output' END
  ) AS validation_errors_summary,
  _ingested_at, _source_file
FROM typed
WHERE (timestamp_typed IS NULL AND timestamp IS NOT NULL)
   OR (turbine_id_typed IS NULL AND turbine_id IS NOT NULL)
   OR (wind_speed_typed IS NULL AND wind_speed IS NOT NULL)
   OR (wind_direction_typed IS NULL AND wind_direction IS NOT NULL)
   OR (power_output_typed IS NULL AND power_output IS NOT NULL)"""

LENIENT_CAST_SQL = f"""WITH {TYPED_CTE}
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output,
       timestamp_typed, turbine_id_typed, wind_speed_typed, wind_direction_typed, power_output_typed,
       _ingested_at, _source_file
FROM typed"""

VALIDATED_READINGS_SQL = f"""WITH {SCORED_CTE}
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
       deviation_sigmas, is_anomaly
FROM validated"""

BOUNDS_FILTER_SQL = f"WITH {CLEANSED_CTE} SELECT * FROM cleansed WHERE {_IN_BOUNDS}"

DROPPED_ROWS_SQL = f"WITH {CLEANSED_CTE} SELECT DISTINCT * FROM cleansed WHERE NOT ({_IN_BOUNDS})"

DEDUPE_BY_KEY_SQL = f"""WITH {SURVIVORS_CTE}
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file
FROM survivors"""

RULE_QUARANTINE_SQL = f"""WITH {CLEANSED_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY timestamp, turbine_id) AS copies FROM cleansed)
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
  concat_ws(',',
    CASE WHEN NOT coalesce(wind_direction BETWEEN 0 AND 360, false) THEN 'wind_direction' END,
    CASE WHEN NOT coalesce(wind_speed >= 0, false) THEN 'wind_speed' END,
    CASE WHEN NOT coalesce(power_output >= 0, false) THEN 'power_output' END,
    CASE WHEN copies > 1 THEN 'duplicate' END) AS validation_errors_summary
FROM counted
WHERE NOT ({_IN_BOUNDS}) OR copies > 1"""

ZSCORE_ANOMALIES_SQL = f"""WITH {CLEANSED_CTE},
s AS (
  SELECT *,
    (power_output - avg(power_output) OVER w) / nullif(stddev_samp(power_output) OVER w, 0) AS deviation_sigmas
  FROM cleansed
  WINDOW w AS (PARTITION BY turbine_id, CAST(timestamp AS DATE)))
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
       deviation_sigmas, coalesce(abs(deviation_sigmas) > 2.0, false) AS is_anomaly
FROM s"""

BOUNDS_FIRST_VALIDATED_SQL = f"""WITH {CLEANSED_CTE},
kept AS (SELECT * FROM cleansed WHERE {_IN_BOUNDS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp, turbine_id
    ORDER BY _ingested_at, _source_file, wind_speed, wind_direction, power_output) AS rn
  FROM kept),
s AS (
  SELECT *,
    (power_output - avg(power_output) OVER w) / nullif(stddev_samp(power_output) OVER w, 0) AS deviation_sigmas
  FROM ranked WHERE rn = 1
  WINDOW w AS (PARTITION BY turbine_id, CAST(timestamp AS DATE)))
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
       deviation_sigmas, coalesce(abs(deviation_sigmas) > 2.0, false) AS is_anomaly
FROM s"""

DUPLICATE_KEYS_SQL = f"""WITH {CLEANSED_CTE}
SELECT timestamp, turbine_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (wind_speed, wind_direction, power_output)) AS BIGINT) AS payloads,
  CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
  min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM cleansed GROUP BY timestamp, turbine_id HAVING count(*) > 1"""


def _summary_sql(period_expr: str, period_name: str) -> str:
    return f"""WITH {SCORED_CTE}
SELECT turbine_id, {period_expr} AS {period_name},
  min(power_output) AS min_power_output, max(power_output) AS max_power_output,
  avg(power_output) AS avg_power_output, avg(wind_speed) AS avg_wind_speed,
  avg(wind_direction) AS avg_wind_direction, CAST(count(*) AS BIGINT) AS reading_count
FROM validated GROUP BY turbine_id, {period_expr}"""


DAILY_SUMMARY_SQL = _summary_sql("date", "date")
HOURLY_SUMMARY_SQL = _summary_sql("date_trunc('hour', timestamp)", "hour")
WEEKLY_SUMMARY_SQL = _summary_sql("CAST(date_trunc('week', date) AS DATE)", "week_start")

ANOMALY_REPORT_SQL = f"""WITH {SCORED_CTE}
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, date, deviation_sigmas,
       observations, mean_power_output
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY turbine_id, date) AS BIGINT) AS observations,
             baseline_mean AS mean_power_output
      FROM validated)
WHERE is_anomaly"""

ANOMALY_DAY_CONTEXT_SQL = f"""WITH {SCORED_CTE},
rep AS (
  SELECT *, count(*) OVER (PARTITION BY turbine_id, date) AS observations FROM validated),
summ AS (
  SELECT turbine_id, date, min(power_output) AS min_power_output, max(power_output) AS max_power_output,
         avg(power_output) AS avg_power_output, CAST(count(*) AS BIGINT) AS reading_count
  FROM validated GROUP BY turbine_id, date)
SELECT r.timestamp, r.turbine_id, r.date, r.power_output, r.deviation_sigmas,
       r.baseline_mean AS mean_power_output, s.min_power_output, s.max_power_output,
       s.avg_power_output, s.reading_count
FROM rep r JOIN summ s USING (turbine_id, date)
WHERE r.is_anomaly"""

_ANOM = "CASE WHEN is_anomaly THEN 1 ELSE 0 END"

TOP_ANOMALIES_SQL = f"""WITH {SCORED_CTE},
cand AS (
  SELECT timestamp, turbine_id, power_output, deviation_sigmas, abs(deviation_sigmas) AS a
  FROM validated WHERE is_anomaly AND isfinite(deviation_sigmas)),
cut AS (SELECT min(a) AS c FROM (SELECT a FROM cand ORDER BY a DESC LIMIT 100)),
by_size AS (SELECT *, rank() OVER (ORDER BY a DESC) AS rnk FROM cand)
SELECT timestamp, turbine_id, power_output, deviation_sigmas, CAST(rnk AS INTEGER) AS rank
FROM by_size, cut WHERE a >= c"""

ANOMALY_RATE_BY_TURBINE_SQL = f"""WITH {SCORED_CTE}
SELECT turbine_id, CAST(count(*) AS BIGINT) AS readings, CAST(sum({_ANOM}) AS BIGINT) AS anomalies,
       sum({_ANOM}) / count(*) AS anomaly_rate,
       CAST(count(DISTINCT CASE WHEN is_anomaly THEN date END) AS BIGINT) AS flagged_days
FROM validated GROUP BY turbine_id"""

ANOMALY_RUNS_SQL = f"""WITH {SCORED_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS rn FROM validated),
a AS (SELECT *, rn - row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS g FROM o WHERE is_anomaly)
SELECT turbine_id, min(timestamp) AS run_start, max(timestamp) AS run_end, CAST(count(*) AS BIGINT) AS readings,
       max(abs(deviation_sigmas)) AS max_abs_deviation
FROM a GROUP BY turbine_id, g"""

ANOMALY_NEIGHBORS_SQL = f"""WITH {SCORED_CTE},
o AS (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp) AS rn FROM validated)
SELECT a.timestamp AS anomaly_timestamp, a.turbine_id, CAST(n.rn - a.rn AS INTEGER) AS position,
       n.timestamp AS neighbor_timestamp, n.power_output, n.is_anomaly
FROM o a JOIN o n
  ON a.turbine_id = n.turbine_id AND n.rn BETWEEN a.rn - 5 AND a.rn + 5 AND n.rn <> a.rn
WHERE a.is_anomaly"""

NONFINITE_READINGS_SQL = f"""WITH {SCORED_CTE},
d AS (SELECT *, CAST(sum({_ANOM}) OVER w AS BIGINT) AS day_flagged_rows, CAST(count(*) OVER w AS BIGINT) AS day_rows
      FROM validated WINDOW w AS (PARTITION BY turbine_id, date))
SELECT timestamp, turbine_id, wind_speed, power_output, day_flagged_rows, day_rows
FROM d WHERE NOT isfinite(wind_speed) OR NOT isfinite(power_output)"""

TURBINE_PROFILE_SQL = f"""WITH {SCORED_CTE},
p AS (
  SELECT turbine_id, min(timestamp) AS first_reading, max(timestamp) AS last_reading,
         CAST(count(DISTINCT date) AS BIGINT) AS days_reported, CAST(count(*) AS BIGINT) AS readings,
         CAST(sum({_ANOM}) AS BIGINT) AS anomalies, avg(power_output) AS avg_power_output
  FROM validated GROUP BY turbine_id)
SELECT p.turbine_id, t.site_code, t.model, t.rated_power_kw, p.first_reading, p.last_reading,
       p.days_reported, p.readings, p.anomalies, p.avg_power_output
FROM p LEFT JOIN turbines t ON t.turbine_id = p.turbine_id"""

FLEET_DAILY_TOTALS_SQL = f"""WITH {SCORED_CTE}
SELECT date, CAST(count(DISTINCT turbine_id) AS BIGINT) AS turbines_reporting, CAST(count(*) AS BIGINT) AS readings,
       CAST(sum({_ANOM}) AS BIGINT) AS anomalies, avg(power_output) AS avg_power_output,
       max(power_output) AS max_power_output
FROM validated GROUP BY date"""

SITE_DAILY_SUMMARY_SQL = f"""WITH {SCORED_CTE},
j AS (SELECT v.*, t.site_code, t.rated_power_kw FROM validated v JOIN turbines t ON v.turbine_id = t.turbine_id),
rated AS (
  SELECT site_code, date, sum(rk) AS reporting_rated_kw
  FROM (SELECT DISTINCT site_code, date, turbine_id, rated_power_kw AS rk FROM j) GROUP BY site_code, date)
SELECT j.site_code, j.date, CAST(count(DISTINCT j.turbine_id) AS BIGINT) AS turbines_reporting,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum({_ANOM}) AS BIGINT) AS anomalies,
       avg(power_output) AS avg_power_output, any_value(r.reporting_rated_kw) AS reporting_rated_kw
FROM j JOIN rated r ON r.site_code = j.site_code AND r.date = j.date
GROUP BY j.site_code, j.date"""

_DAILY_CTE = f"""{SCORED_CTE},
summary AS (
  SELECT turbine_id, date, min(power_output) AS min_power_output, max(power_output) AS max_power_output,
         avg(power_output) AS avg_power_output, avg(wind_speed) AS avg_wind_speed,
         avg(wind_direction) AS avg_wind_direction, CAST(count(*) AS BIGINT) AS reading_count
  FROM validated GROUP BY turbine_id, date)"""

CAPACITY_FACTOR_DAILY_SQL = f"""WITH {_DAILY_CTE}
SELECT s.turbine_id, s.date, t.site_code, s.avg_power_output, t.rated_power_kw,
       s.avg_power_output / t.rated_power_kw AS capacity_factor
FROM summary s JOIN turbines t ON t.turbine_id = s.turbine_id"""

_SPAN_CTE = """span AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-28', INTERVAL 1 DAY)) AS d)),
service AS (
  SELECT t.*, s.date FROM turbines t JOIN span s
    ON t.commissioned_on <= s.date AND (t.decommissioned_on IS NULL OR t.decommissioned_on > s.date))"""

TURBINE_DAY_COMPLETENESS_SQL = f"""WITH {_DAILY_CTE}, {_SPAN_CTE}
SELECT v.turbine_id, v.date, CAST(86400 // v.report_interval_s AS BIGINT) AS expected_readings,
       CAST(coalesce(s.reading_count, 0) AS BIGINT) AS reading_count,
       coalesce(s.reading_count, 0) / (86400 // v.report_interval_s) AS completeness
FROM service v LEFT JOIN summary s ON s.turbine_id = v.turbine_id AND s.date = v.date"""

MISSING_FILES_SQL = f"""WITH {_SPAN_CTE},
expected AS (
  SELECT site_code, data_group, date AS file_date, CAST(count(*) AS BIGINT) AS turbines_expected
  FROM service GROUP BY site_code, data_group, date)
SELECT e.* FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM landing_files f
                  WHERE f.site_code = e.site_code AND f.data_group = e.data_group AND f.file_date = e.file_date)"""

READING_GAPS_SQL = f"""WITH {SCORED_CTE},
o AS (SELECT turbine_id, timestamp, lag(timestamp) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS prev
      FROM validated)
SELECT o.turbine_id, o.prev AS gap_start, o.timestamp AS gap_end,
       (epoch_us(o.timestamp) - epoch_us(o.prev)) / 1e6 AS gap_seconds
FROM o JOIN turbines t ON t.turbine_id = o.turbine_id
WHERE o.prev IS NOT NULL AND (epoch_us(o.timestamp) - epoch_us(o.prev)) / 1e6 > 3 * t.report_interval_s"""

STUCK_SENSOR_RUNS_SQL = f"""WITH {SCORED_CTE},
o AS (SELECT turbine_id, timestamp, power_output,
             lag(power_output) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS prev
      FROM validated),
f AS (SELECT *, CASE WHEN power_output > 0 AND NOT isnan(power_output) AND NOT isnan(prev)
                          AND prev = power_output THEN 0 ELSE 1 END AS s FROM o),
g AS (SELECT *, sum(s) OVER (PARTITION BY turbine_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT turbine_id, min(timestamp) AS run_start, max(timestamp) AS run_end, CAST(count(*) AS BIGINT) AS readings,
       min(power_output) AS power_output
FROM g WHERE power_output > 0 AND NOT isnan(power_output)
GROUP BY turbine_id, grp HAVING count(*) >= 6"""

POWER_CURVE_BINS_SQL = f"""WITH {SCORED_CTE}
SELECT lower(trim(t.model)) AS model_key, CAST(floor(v.wind_speed) AS INTEGER) AS speed_bin,
       CAST(count(*) AS BIGINT) AS readings, avg(v.power_output) AS avg_power_output,
       avg(v.power_output / t.rated_power_kw) AS avg_load
FROM validated v JOIN turbines t ON t.turbine_id = v.turbine_id
WHERE isfinite(v.wind_speed) AND isfinite(v.power_output)
GROUP BY 1, 2"""

WIND_DIRECTION_ROSE_SQL = f"""WITH {SCORED_CTE}
SELECT t.site_code, CAST(floor(v.wind_direction / 30) AS INTEGER) % 12 AS sector,
       CAST(count(*) AS BIGINT) AS readings, avg(v.wind_speed) AS avg_wind_speed
FROM validated v JOIN turbines t ON t.turbine_id = v.turbine_id
GROUP BY 1, 2"""

ORPHAN_READINGS_SQL = f"""WITH {CLEANSED_CTE}
SELECT c.*, CASE WHEN t.turbine_id IS NULL THEN 'unknown_turbine' ELSE 'out_of_service' END AS reason
FROM cleansed c LEFT JOIN turbines t ON t.turbine_id = c.turbine_id
WHERE t.turbine_id IS NULL
   OR CAST(c.timestamp AS DATE) < t.commissioned_on
   OR (t.decommissioned_on IS NOT NULL AND CAST(c.timestamp AS DATE) >= t.decommissioned_on)"""

DAILY_SUMMARY_DELTA_SQL = f"""WITH {_DAILY_CTE}
SELECT turbine_id, date, avg_power_output,
       lag(date) OVER w AS prev_date,
       avg_power_output - lag(avg_power_output) OVER w AS avg_power_change,
       CAST(reading_count - lag(reading_count) OVER w AS BIGINT) AS reading_count_change
FROM summary WINDOW w AS (PARTITION BY turbine_id ORDER BY date)"""

TURBINE_QUALITY_SCORECARD_SQL = f"""WITH {SCORED_CTE},
c2 AS (SELECT *, count(*) OVER (PARTITION BY timestamp, turbine_id) AS copies,
              NOT ({_IN_BOUNDS}) AS oob FROM cleansed),
per AS (SELECT turbine_id, count(*) AS cleansed_rows,
               sum(CASE WHEN copies > 1 THEN 1 ELSE 0 END) AS duplicate_rows,
               sum(CASE WHEN oob THEN 1 ELSE 0 END) AS out_of_bounds_rows,
               sum(CASE WHEN copies > 1 OR oob THEN 1 ELSE 0 END) AS q
        FROM c2 GROUP BY turbine_id),
v AS (SELECT turbine_id, count(*) AS vr, sum({_ANOM}) AS an FROM validated GROUP BY turbine_id)
SELECT per.turbine_id, CAST(cleansed_rows AS BIGINT) AS cleansed_rows,
       CAST(duplicate_rows AS BIGINT) AS duplicate_rows, CAST(out_of_bounds_rows AS BIGINT) AS out_of_bounds_rows,
       CAST(coalesce(vr, 0) AS BIGINT) AS validated_rows, CAST(coalesce(an, 0) AS BIGINT) AS anomalies,
       q / cleansed_rows AS quarantine_share
FROM per LEFT JOIN v ON v.turbine_id = per.turbine_id"""

_FIELDS = ("timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output")


def _cleanse_metric(f: str) -> str:
    return (
        f"SELECT 'cleanse' AS stage, 'valid_{f}' AS rule, CAST(count({f}_typed) AS BIGINT) AS passed, "
        f"CAST(count(*) - count({f}_typed) AS BIGINT) AS failed FROM typed"
    )


def _bounds_metric(name: str, pred: str) -> str:
    return (
        f"SELECT 'bounds', '{name}', CAST(sum(CASE WHEN coalesce({pred}, false) THEN 1 ELSE 0 END) AS BIGINT), "
        f"CAST(sum(CASE WHEN coalesce({pred}, false) THEN 0 ELSE 1 END) AS BIGINT) FROM survivors"
    )


EXPECTATION_METRICS_SQL = (
    f"WITH {SURVIVORS_CTE}\n"
    + "\nUNION ALL ".join(
        [_cleanse_metric(f) for f in _FIELDS]
        + [
            _bounds_metric("valid_wind_direction", "wind_direction BETWEEN 0 AND 360"),
            _bounds_metric("valid_wind_speed", "wind_speed >= 0"),
            _bounds_metric("valid_power_output", "power_output >= 0"),
        ]
    )
)

COLUMN_NULL_AUDIT_SQL = f"WITH {TYPED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS column_name, CAST(count(*) - count({f}) AS BIGINT) AS nulls, "
    f"CAST(count({f}) - count({f}_typed) AS BIGINT) AS invalid, CAST(count({f}_typed) AS BIGINT) AS valid FROM typed"
    for f in _FIELDS
)

_OUTCOME = """CASE
    WHEN timestamp_typed IS NOT NULL AND turbine_id_typed IS NOT NULL AND wind_speed_typed IS NOT NULL
         AND wind_direction_typed IS NOT NULL AND power_output_typed IS NOT NULL THEN 'cleansed'
    WHEN (timestamp_typed IS NULL AND timestamp IS NOT NULL) OR (turbine_id_typed IS NULL AND turbine_id IS NOT NULL)
         OR (wind_speed_typed IS NULL AND wind_speed IS NOT NULL)
         OR (wind_direction_typed IS NULL AND wind_direction IS NOT NULL)
         OR (power_output_typed IS NULL AND power_output IS NOT NULL) THEN 'cast_quarantine'
    ELSE 'blank_only' END"""

STAGE_COUNTS_SQL = f"""WITH {SCORED_CTE},
o AS (SELECT {_OUTCOME} AS outcome FROM typed),
rq AS (SELECT count(*) AS n FROM (
        SELECT *, count(*) OVER (PARTITION BY timestamp, turbine_id) AS copies FROM cleansed)
       WHERE NOT ({_IN_BOUNDS}) OR copies > 1),
n AS (SELECT
  (SELECT count(*) FROM o) AS raw,
  (SELECT count(*) FROM o WHERE outcome = 'cast_quarantine') AS cast_quarantine,
  (SELECT count(*) FROM o WHERE outcome = 'blank_only') AS blank_only,
  (SELECT count(*) FROM cleansed) AS cleansed,
  (SELECT count(*) FROM survivors) AS survivors,
  (SELECT count(*) FROM validated) AS validated,
  (SELECT n FROM rq) AS rule_quarantine,
  (SELECT count(*) FROM validated WHERE is_anomaly) AS anomalies,
  (SELECT count(*) FROM (SELECT DISTINCT turbine_id, date FROM validated)) AS summary_rows)
SELECT stage, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'raw' AS stage, raw AS rows FROM n
  UNION ALL SELECT 'cast_quarantine', cast_quarantine FROM n
  UNION ALL SELECT 'blank_only', blank_only FROM n
  UNION ALL SELECT 'cleansed', cleansed FROM n
  UNION ALL SELECT 'duplicates_collapsed', cleansed - survivors FROM n
  UNION ALL SELECT 'bounds_dropped', survivors - validated FROM n
  UNION ALL SELECT 'validated', validated FROM n
  UNION ALL SELECT 'rule_quarantine', rule_quarantine FROM n
  UNION ALL SELECT 'anomalies', anomalies FROM n
  UNION ALL SELECT 'summary_rows', summary_rows FROM n)"""

QUARANTINE_REASON_COUNTS_SQL = f"""WITH {CLEANSED_CTE},
cq AS ({CAST_QUARANTINE_SQL.replace(f"WITH {TYPED_CTE}", "")}),
rq AS (
  SELECT _ingested_at, concat_ws(',',
    CASE WHEN NOT coalesce(wind_direction BETWEEN 0 AND 360, false) THEN 'wind_direction' END,
    CASE WHEN NOT coalesce(wind_speed >= 0, false) THEN 'wind_speed' END,
    CASE WHEN NOT coalesce(power_output >= 0, false) THEN 'power_output' END,
    CASE WHEN copies > 1 THEN 'duplicate' END) AS validation_errors_summary
  FROM (SELECT *, count(*) OVER (PARTITION BY timestamp, turbine_id) AS copies FROM cleansed)
  WHERE NOT ({_IN_BOUNDS}) OR copies > 1),
pooled AS (
  SELECT 'cast' AS quarantine, validation_errors_summary, _ingested_at FROM cq
  UNION ALL SELECT 'rule', validation_errors_summary, _ingested_at FROM rq)
SELECT quarantine, reason, ingest_date, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT quarantine, unnest(string_split(validation_errors_summary, ',')) AS reason,
             CAST(_ingested_at AS DATE) AS ingest_date FROM pooled)
GROUP BY quarantine, reason, ingest_date"""

INGEST_RUN_QUALITY_SQL = f"""WITH {TYPED_CTE},
o AS (SELECT _ingested_at, _source_file, {_OUTCOME} AS outcome FROM typed)
SELECT _ingested_at AS ingested_at, CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(sum(CASE WHEN outcome = 'cleansed' THEN 1 ELSE 0 END) AS BIGINT) AS cleansed_rows,
       CAST(sum(CASE WHEN outcome = 'cast_quarantine' THEN 1 ELSE 0 END) AS BIGINT) AS cast_quarantined,
       CAST(sum(CASE WHEN outcome = 'blank_only' THEN 1 ELSE 0 END) AS BIGINT) AS blank_only,
       sum(CASE WHEN outcome = 'cast_quarantine' THEN 1 ELSE 0 END) / count(*) AS invalid_share
FROM o GROUP BY _ingested_at"""

FILE_RECONCILIATION_SQL = f"""WITH {TYPED_CTE},
o AS (SELECT _source_file, {_OUTCOME} AS outcome FROM typed),
per AS (SELECT _source_file, count(*) AS landed_rows,
               sum(CASE WHEN outcome = 'cleansed' THEN 1 ELSE 0 END) AS cleansed_rows,
               sum(CASE WHEN outcome = 'cast_quarantine' THEN 1 ELSE 0 END) AS cast_quarantined
        FROM o GROUP BY _source_file),
j AS (SELECT f.file_path, f.site_code, f.file_date, f.declared_rows,
             CAST(coalesce(p.landed_rows, 0) AS BIGINT) AS landed_rows,
             CAST(coalesce(p.cleansed_rows, 0) AS BIGINT) AS cleansed_rows,
             CAST(coalesce(p.cast_quarantined, 0) AS BIGINT) AS cast_quarantined
      FROM landing_files f LEFT JOIN per p ON p._source_file = f.file_path)
SELECT *, CAST(CASE WHEN landed_rows > 0 THEN declared_rows - landed_rows END AS BIGINT) AS missing_rows,
       CASE WHEN landed_rows = 0 THEN 'not_ingested'
            WHEN declared_rows - landed_rows > 0 THEN 'short'
            WHEN declared_rows - landed_rows < 0 THEN 'extra'
            ELSE 'complete' END AS status
FROM j"""

LATE_FILES_SQL = """WITH d AS (
  SELECT *, CAST(CAST(file_date + 1 AS TIMESTAMP) + INTERVAL 10 HOUR + INTERVAL 15 MINUTE AS TIMESTAMPTZ) AS due
  FROM landing_files)
SELECT file_path, site_code, file_date, landed_at, (epoch_us(landed_at) - epoch_us(due)) / 3.6e9 AS hours_late
FROM d WHERE landed_at > due"""

LATE_ARRIVALS_SQL = f"""WITH {CLEANSED_CTE}
SELECT CAST(timestamp AS DATE) AS reading_date,
       CAST(CAST(_ingested_at AS DATE) - CAST(timestamp AS DATE) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS rows
FROM cleansed GROUP BY 1, 2"""

CLOCK_FAULTS_SQL = f"""WITH {CLEANSED_CTE}
SELECT *, CASE WHEN CAST(timestamp AS TIMESTAMPTZ) > _ingested_at THEN 'future' ELSE 'stale' END AS reason
FROM cleansed
WHERE CAST(timestamp AS TIMESTAMPTZ) > _ingested_at
   OR CAST(timestamp AS TIMESTAMPTZ) < _ingested_at - INTERVAL 30 DAY"""

_LINE = r"regexp_replace(line, '\r$', '')"
_FIELDS_OF_LINE = rf"""regexp_extract_all(',' || {_LINE}, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1)"""
_PINNED = "['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output']"

_HEADERS_CTE = rf"""headers AS (
  SELECT file_path,
         regexp_replace({_LINE}, '^' || chr(65279), '') AS header
  FROM landing_lines WHERE line_no = 1),
named AS (
  SELECT file_path, header,
         list_transform(string_split(header, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
  FROM headers)"""

HEADER_DRIFT_CHECK_SQL = f"""WITH {_HEADERS_CTE}
SELECT file_path, header, names = {_PINNED} AS accepted,
  CASE WHEN names = {_PINNED} THEN NULL
       WHEN list_sort(names) = list_sort({_PINNED}) THEN 'reordered'
       WHEN list_has_all(names, {_PINNED}) THEN 'extra_columns'
       ELSE 'missing_columns' END AS problem
FROM named"""

CSV_BAD_LINES_SQL = f"""WITH {_HEADERS_CTE},
accepted AS (SELECT file_path FROM named WHERE names = {_PINNED}),
counted AS (
  SELECT l.file_path, l.line_no, CAST(len({_FIELDS_OF_LINE}) AS INTEGER) AS fields, l.line
  FROM landing_lines l JOIN accepted a ON a.file_path = l.file_path
  WHERE l.line_no > 1 AND {_LINE} <> '')
SELECT * FROM counted WHERE fields <> 5"""


def _unquoted(expr: str) -> str:
    return (
        f"""nullif(CASE WHEN starts_with({expr}, '"') """
        f"""THEN replace(regexp_replace(regexp_replace({expr}, '^"', ''), '"$', ''), '""', '"') """
        f"""ELSE {expr} END, '')"""
    )


def _by_name(name: str) -> str:
    pos = f"list_position(n.names, '{name}')"
    return f"CASE WHEN {pos} IS NOT NULL THEN {_unquoted(f'd.fields[{pos}]')} END AS {name}"


CSV_BATCH_SCAN_SQL = f"""WITH {_HEADERS_CTE},
data AS (
  SELECT file_path, line_no, {_FIELDS_OF_LINE} AS fields
  FROM landing_lines WHERE line_no > 1 AND {_LINE} <> '')
SELECT d.file_path, d.line_no,
  {_by_name('timestamp')}, {_by_name('turbine_id')}, {_by_name('wind_speed')},
  {_by_name('wind_direction')}, {_by_name('power_output')}
FROM data d JOIN named n ON n.file_path = d.file_path"""

# Rows of newly landed files, as an ingestion run appends them.  Their
# ingestion instant only has to be later than every landed one; the queries
# below return no ingestion instants.
_NEW_INSTANT = "TIMESTAMPTZ '2999-01-01 00:00:00+00'"

_RAW_ALL_CTE = f"""{_HEADERS_CTE},
accepted AS (SELECT file_path FROM named WHERE names = {_PINNED}),
new_lines AS (
  SELECT l.file_path, {_FIELDS_OF_LINE} AS fields
  FROM landing_lines l JOIN accepted a ON a.file_path = l.file_path
  WHERE l.line_no > 1 AND {_LINE} <> ''),
new_raw AS (
  SELECT {_unquoted('fields[1]')} AS timestamp, {_unquoted('fields[2]')} AS turbine_id,
         {_unquoted('fields[3]')} AS wind_speed, {_unquoted('fields[4]')} AS wind_direction,
         {_unquoted('fields[5]')} AS power_output, {_NEW_INSTANT} AS _ingested_at, file_path AS _source_file
  FROM new_lines),
raw_all AS (
  SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file
  FROM landed_readings
  UNION ALL SELECT * FROM new_raw)"""

_SUMMARY_COLUMNS = """turbine_id, date,
  min(power_output) AS min_power_output, max(power_output) AS max_power_output,
  avg(power_output) AS avg_power_output, avg(wind_speed) AS avg_wind_speed,
  avg(wind_direction) AS avg_wind_direction, CAST(count(*) AS BIGINT) AS reading_count"""

DAILY_RUN_SQL = f"""WITH {_RAW_ALL_CTE}, {_scored_cte("raw_all")}
SELECT {_SUMMARY_COLUMNS} FROM validated GROUP BY turbine_id, date"""

SUMMARY_MERGE_SQL = DAILY_RUN_SQL

REFRESH_CHANGED_DAYS_SQL = f"""WITH {_RAW_ALL_CTE}, {_scored_cte("raw_all")},
changed AS (
  SELECT DISTINCT turbine_id, CAST(timestamp AS DATE) AS date
  FROM cleansed WHERE _ingested_at = {_NEW_INSTANT})
SELECT {_SUMMARY_COLUMNS.replace("turbine_id, date,", "v.turbine_id, v.date,")}
FROM validated v JOIN changed c ON c.turbine_id = v.turbine_id AND c.date = v.date
GROUP BY v.turbine_id, v.date"""

FLAG_CHANGES_AFTER_LATE_DATA_SQL = f"""WITH {_RAW_ALL_CTE}, {_scored_cte("raw_all", "_after")}, {_scored_cte("landed_readings", "_before")}
SELECT b.timestamp, b.turbine_id, b.deviation_sigmas AS before_deviation, a.deviation_sigmas AS after_deviation,
       b.is_anomaly AS before_flag, a.is_anomaly AS after_flag
FROM validated_before b LEFT JOIN validated_after a ON a.timestamp = b.timestamp AND a.turbine_id = b.turbine_id
WHERE a.is_anomaly IS NULL OR a.is_anomaly <> b.is_anomaly"""


RESEND_RATE_DAILY_SQL = f"""WITH {CLEANSED_CTE},
per_key AS (
  SELECT timestamp, turbine_id, count(*) AS copies,
         count(DISTINCT (wind_speed, wind_direction, power_output)) AS payloads
  FROM cleansed GROUP BY timestamp, turbine_id)
SELECT CAST(timestamp AS DATE) AS reading_date, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS keys, CAST(sum(copies) - count(*) AS BIGINT) AS resent_rows,
       CAST(count(*) FILTER (WHERE payloads > 1) AS BIGINT) AS conflicting_keys,
       (sum(copies) - count(*)) / sum(copies) AS resend_share
FROM per_key GROUP BY 1"""

POWER_CURVE_SHORTFALLS_SQL = f"""WITH {SCORED_CTE},
rows AS (
  SELECT v.timestamp, v.turbine_id, lower(trim(t.model)) AS model_key,
         CAST(floor(v.wind_speed) AS INTEGER) AS speed_bin, v.wind_speed, v.power_output,
         v.power_output / t.rated_power_kw AS load
  FROM validated v JOIN turbines t ON t.turbine_id = v.turbine_id
  WHERE isfinite(v.wind_speed) AND isfinite(v.power_output)),
curve AS (
  SELECT model_key, speed_bin, avg(power_output) AS expected_power
  FROM rows GROUP BY model_key, speed_bin
  HAVING count(*) >= 30 AND avg(load) >= 0.1)
SELECT r.timestamp, r.turbine_id, r.model_key, r.speed_bin, r.wind_speed, r.power_output, c.expected_power,
       r.power_output / c.expected_power AS power_ratio
FROM rows r JOIN curve c ON c.model_key = r.model_key AND c.speed_bin = r.speed_bin
WHERE r.power_output / c.expected_power < 0.5"""


TYPED_PROJECTION_SQL = f"""WITH {TYPED_CTE}
SELECT timestamp_typed AS timestamp, turbine_id_typed AS turbine_id, wind_speed_typed AS wind_speed,
       wind_direction_typed AS wind_direction, power_output_typed AS power_output, _ingested_at, _source_file
FROM typed"""

DUPLICATE_COUNT_SQL = f"""WITH {CLEANSED_CTE}
SELECT *, count(*) OVER (PARTITION BY timestamp, turbine_id) AS copies FROM cleansed"""

REJECTED_FILES_BY_RUN_SQL = f"""WITH cleaned AS (
  SELECT read_at, file_path, data_lines,
         regexp_replace(regexp_replace(header, '^\ufeff', ''), '\r$', '') AS header
  FROM file_headers),
named AS (
  SELECT *, list_transform(string_split(header, ','), lambda n: lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g'))) AS names
  FROM cleaned)
SELECT read_at, file_path, header,
  CASE WHEN NOT list_has_all(names, {_PINNED}) THEN 'missing_columns'
       WHEN len(names) > 5 THEN 'extra_columns' ELSE 'reordered' END AS problem, data_lines
FROM named WHERE names <> {_PINNED}"""

TURBINE_DAY_RESENDS_SQL = f"""WITH {CLEANSED_CTE},
counted AS (
  SELECT turbine_id, CAST(timestamp AS DATE) AS date, count(*) AS cleansed_rows,
         count(*) - count(DISTINCT timestamp) AS resent_rows,
         count(*) - count(DISTINCT (timestamp, _source_file)) AS same_file_resends
  FROM cleansed GROUP BY ALL)
SELECT *, resent_rows - same_file_resends AS other_file_resends, resent_rows / cleansed_rows AS resent_share
FROM counted"""

_FINITE = "NOT isnan({0}) AND abs({0}) < 'infinity'::DOUBLE"

DAILY_SUMMARY_BY_RULES_SQL = f"""WITH {CLEANSED_CTE},
ranked AS (
  SELECT *, CAST(timestamp AS DATE) AS date, row_number() OVER (PARTITION BY timestamp, turbine_id
    ORDER BY _ingested_at, _source_file, wind_speed, wind_direction, power_output) AS rn
  FROM cleansed WHERE {_IN_BOUNDS} AND {_FINITE.format("wind_speed")} AND {_FINITE.format("power_output")}),
s AS (
  SELECT *, (power_output - avg(power_output) OVER w) / nullif(stddev_samp(power_output) OVER w, 0) AS z
  FROM ranked WHERE rn = 1
  WINDOW w AS (PARTITION BY turbine_id, date))
SELECT turbine_id, date, min(power_output) AS min_power_output, max(power_output) AS max_power_output,
       avg(power_output) AS avg_power_output, avg(wind_speed) AS avg_wind_speed,
       avg(wind_direction) AS avg_wind_direction, count(*) AS reading_count,
       max(wind_speed) AS max_wind_speed, count(*) FILTER (WHERE abs(z) > 2.0) AS anomalies
FROM s GROUP BY turbine_id, date"""

ENERGY_AVAILABILITY_DAILY_SQL = f"""WITH {SCORED_CTE}, {_SPAN_CTE},
power AS (
  SELECT turbine_id, date, sum(power_output) AS power, count(*) AS n
  FROM validated WHERE {_FINITE.format("power_output")} GROUP BY turbine_id, date),
days AS (
  SELECT v.turbine_id, v.date, v.site_code, v.rated_power_kw AS rated, v.report_interval_s AS every, p.power,
         greatest(0, 86400 - coalesce(p.n, 0) * v.report_interval_s) AS silent,
         avg(p.power / p.n / v.rated_power_kw) OVER (PARTITION BY v.site_code, v.date) AS site_load
  FROM service v LEFT JOIN power p ON p.turbine_id = v.turbine_id AND p.date = v.date
  WHERE v.rated_power_kw > 0 AND {_FINITE.format("v.rated_power_kw")} AND v.report_interval_s > 0),
energy AS (
  SELECT *, coalesce(power * every / 3600, 0) AS produced,
         CASE WHEN silent = 0 THEN 0 ELSE silent / 3600 * rated * site_load END AS lost
  FROM days)
SELECT turbine_id, date, produced, silent, site_load, lost, produced / nullif(produced + lost, 0) AS availability
FROM energy"""

QUARANTINE_REPEAT_OFFENDERS_SQL = f"""WITH {TYPED_CTE},
rejected AS ({CAST_QUARANTINE_SQL.replace(f"WITH {TYPED_CTE}", "")}),
files AS (
  SELECT f.file_path, f.site_code, f.data_group, l.n AS landed_rows, coalesce(q.n, 0) AS quarantined_rows,
         coalesce(q.n, 0) / l.n AS share
  FROM landing_files f
  JOIN (SELECT _source_file, count(*) AS n FROM landed_readings GROUP BY 1) l ON l._source_file = f.file_path
  LEFT JOIN (SELECT _source_file, count(*) AS n FROM rejected GROUP BY 1) q ON q._source_file = f.file_path),
judged AS (
  SELECT *, avg(share) OVER w AS site_share, (share - avg(share) OVER w) / nullif(stddev_samp(share) OVER w, 0) AS z
  FROM files WINDOW w AS (PARTITION BY site_code))
SELECT file_path, site_code, data_group, landed_rows, quarantined_rows, share, site_share, z,
       count(*) OVER (PARTITION BY site_code, data_group) AS offences
FROM judged WHERE z > 2.0"""

SUMMARY_VERSIONS_SQL = f"""WITH {SCORED_CTE},
runs AS (SELECT DISTINCT turbine_id, date, _ingested_at AS valid_from FROM validated)
SELECT r.turbine_id, r.date, r.valid_from,
  lead(r.valid_from) OVER (PARTITION BY r.turbine_id, r.date ORDER BY r.valid_from) AS valid_to,
  min(power_output) AS min_power_output, max(power_output) AS max_power_output,
  avg(power_output) AS avg_power_output, avg(wind_speed) AS avg_wind_speed,
  avg(wind_direction) AS avg_wind_direction, count(*) AS reading_count
FROM runs r JOIN validated v ON v.turbine_id = r.turbine_id AND v.date = r.date AND v._ingested_at <= r.valid_from
GROUP BY r.turbine_id, r.date, r.valid_from"""

TEN_MINUTE_SERIES_SQL = f"""WITH {SCORED_CTE},
s AS (
  SELECT turbine_id, epoch_us(timestamp) // 600000000 AS slot, count(*) AS readings,
         avg(wind_speed) AS ws, avg(power_output) AS p
  FROM validated
  WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-03-28' AND isfinite(wind_speed) AND isfinite(power_output)
  GROUP BY ALL),
grid AS (SELECT turbine_id, unnest(range(min(slot), max(slot) + 1)) AS slot FROM s GROUP BY turbine_id),
near AS (
  SELECT turbine_id, g.slot, coalesce(readings, 0) AS readings,
         last_value(s.slot IGNORE NULLS) OVER b AS s0, last_value(ws IGNORE NULLS) OVER b AS w0, last_value(p IGNORE NULLS) OVER b AS p0,
         first_value(s.slot IGNORE NULLS) OVER a AS s1, first_value(ws IGNORE NULLS) OVER a AS w1, first_value(p IGNORE NULLS) OVER a AS p1
  FROM grid g LEFT JOIN (SELECT turbine_id AS t, * EXCLUDE (turbine_id) FROM s) s ON s.t = g.turbine_id AND s.slot = g.slot
  WINDOW b AS (PARTITION BY turbine_id ORDER BY g.slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY turbine_id ORDER BY g.slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT turbine_id, make_timestamp(slot * 600000000) AS slot_start, readings,
  CASE WHEN s0 = s1 THEN w0 ELSE w0 + (w1 - w0) * (slot - s0) / (s1 - s0) END AS wind_speed,
  CASE WHEN s0 = s1 THEN p0 ELSE p0 + (p1 - p0) * (slot - s0) / (s1 - s0) END AS power_output,
  CASE WHEN s0 = s1 THEN 0 ELSE s1 - s0 - 1 END AS gap_slots
FROM near"""

LATEST_READINGS_SQL = f"""WITH {CLEANSED_CTE}
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file
FROM cleansed WHERE {_IN_BOUNDS} AND timestamp <= _ingested_at
QUALIFY row_number() OVER (PARTITION BY turbine_id
  ORDER BY timestamp DESC, _ingested_at, _source_file, wind_speed, wind_direction, power_output) = 1"""
