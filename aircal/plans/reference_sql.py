"""Plain SQL statements of what the jobs compute, for DuckDB over the same
parquet tables registered as views under their table names.

They serve as independent checks in the tests: each statement restates a
job's result set with set-based SQL, without any of the Spark plan choices.
Shared steps are written once as common table expressions.
"""

from __future__ import annotations

from aircal.fields import (
    CHANNELS,
    CORRELATION_FIELDS,
    CROSS_COLUMNS,
    CROSS_ROWS,
    ELECTRODES,
    LINEAR_FEATURES,
    PLAUSIBLE_RANGES,
    POLLUTANTS,
)


def _nullify(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR {c} = -999 THEN NULL ELSE {c} END"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _list(cols, fmt="{c}") -> str:
    return ", ".join(fmt.format(c=c) for c in cols)


# Deliveries collapsed per (sensor, ts), classified by the ingest rules.
_SAMPLES = f"""
samples AS (
    SELECT sensor, ts, min(received_at) AS received_at, count(*) AS copies,
           struct_pack({", ".join(f"{c} := arg_min_null({_nullify(c)}, struct_pack(r := received_at, m := {_nullify(c)} IS NULL, v := coalesce({_nullify(c)}, '-inf'::DOUBLE)))" for c in CHANNELS)}) AS v
    FROM sensor_readings GROUP BY sensor, ts
),
classified AS (
    SELECT s.sensor, s.ts, s.received_at, s.copies, s.v,
           CASE WHEN d.installed_at IS NULL THEN 'unknown_sensor'
                WHEN s.ts < d.installed_at THEN 'before_install'
                WHEN s.ts > s.received_at THEN 'future' END AS reason
    FROM samples s LEFT JOIN sensors d ON d.sensor = s.sensor
),
clean AS (
    SELECT sensor, ts, received_at, {_list(CHANNELS, "v.{c} AS {c}")}
    FROM classified WHERE reason IS NULL
)"""

_HOURLY = f"""
hourly AS (
    SELECT sensor, date_trunc('hour', ts) AS hour, count(*) AS n, {_list(CHANNELS, "avg({c}) AS {c}")}
    FROM clean GROUP BY sensor, date_trunc('hour', ts)
)"""

_STATIONS = f"""
station_latest AS (
    SELECT station, ts, period_min,
           arg_max(struct_pack({", ".join(f"{c} := {_nan_null(c)}" for c in POLLUTANTS)},
                               status := status, published_at := published_at), published_at) AS v,
           count(DISTINCT published_at) - 1 AS revisions
    FROM station_readings GROUP BY station, ts, period_min
),
station_current AS (
    SELECT station, ts, CAST(period_min AS INTEGER) AS period_min, {_list(POLLUTANTS, "v.{c} AS {c}")},
           v.status AS status, v.published_at AS published_at, CAST(revisions AS INTEGER) AS revisions
    FROM station_latest
)"""

_PLACED = """
placed AS (
    SELECT h.sensor, h.hour, min(c.station) AS station, min(c.colocation_id) AS colocation_id
    FROM (SELECT DISTINCT sensor, hour FROM hourly) h
    JOIN colocations c
      ON c.sensor = h.sensor AND c.valid_from <= h.hour AND (c.valid_to IS NULL OR h.hour < c.valid_to)
    GROUP BY h.sensor, h.hour
    HAVING min(c.station) = max(c.station)
)"""


def _calibration_cte(target: str) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in LINEAR_FEATURES)
    return f"""
inputs AS (SELECT sensor, hour, {_list(LINEAR_FEATURES)} FROM hourly WHERE {complete}),
targets AS (
    SELECT station, ts AS hour, {target} AS target FROM station_current
    WHERE period_min = 60 AND {target} IS NOT NULL
),
calib AS (
    SELECT i.sensor, i.hour, p.station, {_list(LINEAR_FEATURES, "i.{c}")},
           i.raw_adc_no2_w - i.raw_adc_no2_a AS no2_w_a,
           i.raw_adc_no_w - i.raw_adc_no_a AS no_w_a,
           i.raw_adc_o3_w - i.raw_adc_o3_a AS o3_w_a,
           t.target
    FROM inputs i
    JOIN placed p ON p.sensor = i.sensor AND p.hour = i.hour
    JOIN targets t ON t.station = p.station AND t.hour = i.hour
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CLEAN_SENSOR_READINGS = _with(_SAMPLES) + "SELECT * FROM clean"

QUARANTINED_SENSOR_READINGS = _with(_SAMPLES) + """
SELECT sensor, ts, reason, copies, received_at AS first_received FROM classified WHERE reason IS NOT NULL"""

CURRENT_STATION_READINGS = _with(_STATIONS) + "SELECT * FROM station_current"

HOURLY_STATION_NO2 = _with(_STATIONS) + """
SELECT station, ts AS hour, ref_no2 AS value, status FROM station_current
WHERE period_min = 60 AND ref_no2 IS NOT NULL"""

HOURLY_SENSOR_MEANS = _with(_SAMPLES, _HOURLY) + "SELECT * FROM hourly"

SCAN_SERIES_DEFAULT = _with(_SAMPLES) + f"""
SELECT sensor, ts, {_list(LINEAR_FEATURES)} FROM clean
WHERE ts >= TIMESTAMPTZ '2025-06-02 00:00:00+00' AND ts < TIMESTAMPTZ '2025-06-30 00:00:00+00'"""

COLOCATION_AT_TIME = _with(_SAMPLES, _HOURLY, _PLACED) + "SELECT sensor, hour, station, colocation_id FROM placed"

CALIBRATION_SET_NO2 = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED, _calibration_cte("ref_no2")) + "SELECT * FROM calib"


def _outlier_filter(alias: str, stats: str, fields) -> str:
    return " OR ".join(
        f"({stats}.{f}_sd > 0 AND abs({alias}.{f} - {stats}.{f}_mean) >= 3 * {stats}.{f}_sd)" for f in fields
    )


NO_RESIDUALS = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED) + f"""
, s_in AS (
    SELECT sensor, hour, raw_adc_no_w, raw_adc_no_a FROM hourly
    WHERE raw_adc_no_w IS NOT NULL AND raw_adc_no_a IS NOT NULL
),
s_stats AS (
    SELECT sensor, {_list(["raw_adc_no_w", "raw_adc_no_a"], "avg({c}) AS {c}_mean, stddev_pop({c}) AS {c}_sd")}
    FROM s_in GROUP BY sensor
),
s_kept AS (
    SELECT i.* FROM s_in i JOIN s_stats s ON s.sensor = i.sensor
    WHERE NOT ({_outlier_filter("i", "s", ["raw_adc_no_w", "raw_adc_no_a"])})
),
t_in AS (
    SELECT station, ts AS hour, ref_no FROM station_current WHERE period_min = 60 AND ref_no IS NOT NULL
),
t_stats AS (SELECT station, avg(ref_no) AS ref_no_mean, stddev_pop(ref_no) AS ref_no_sd FROM t_in GROUP BY station),
t_kept AS (
    SELECT i.* FROM t_in i JOIN t_stats s ON s.station = i.station
    WHERE NOT ({_outlier_filter("i", "s", ["ref_no"])})
),
placed_kept AS (
    SELECT h.sensor, h.hour, min(c.station) AS station
    FROM s_kept h
    JOIN colocations c
      ON c.sensor = h.sensor AND c.valid_from <= h.hour AND (c.valid_to IS NULL OR h.hour < c.valid_to)
    GROUP BY h.sensor, h.hour
    HAVING min(c.station) = max(c.station)
)
SELECT k.sensor, k.hour, p.station, k.raw_adc_no_w - k.raw_adc_no_a AS no_w_a, t.ref_no,
       t.ref_no - (k.raw_adc_no_w - k.raw_adc_no_a) AS residual
FROM s_kept k
JOIN placed_kept p ON p.sensor = k.sensor AND p.hour = k.hour
JOIN t_kept t ON t.station = p.station AND t.hour = k.hour"""

_OUTLIER_STATS = f"""
o_in AS (
    SELECT sensor, hour, {_list(LINEAR_FEATURES)} FROM hourly
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in LINEAR_FEATURES)}
),
o_stats AS (
    SELECT sensor, {_list(LINEAR_FEATURES, "avg({c}) AS {c}_mean, stddev_pop({c}) AS {c}_sd")}
    FROM o_in GROUP BY sensor
)"""

OUTLIER_HOURS = _with(_SAMPLES, _HOURLY, _OUTLIER_STATS) + "\nUNION ALL\n".join(
    f"""SELECT i.sensor, i.hour, '{f}' AS field, i.{f} AS value, (i.{f} - s.{f}_mean) / s.{f}_sd AS z
FROM o_in i JOIN o_stats s ON s.sensor = i.sensor
WHERE s.{f}_sd > 0 AND abs(i.{f} - s.{f}_mean) >= 3 * s.{f}_sd"""
    for f in LINEAR_FEATURES
)

DAILY_SENSOR_COMPLETENESS = _with(_SAMPLES) + f"""
SELECT c.sensor, CAST(c.ts AS DATE) AS day, count(*) AS samples,
       CAST(floor(86400 / d.sampling_s) AS BIGINT) AS expected,
       count(*) / floor(86400 / d.sampling_s) AS completeness,
       sum(CASE WHEN {" AND ".join(f"c.{x} IS NULL" for x in CHANNELS)} THEN 1 ELSE 0 END) AS empty_rows
FROM clean c JOIN sensors d ON d.sensor = c.sensor
GROUP BY c.sensor, CAST(c.ts AS DATE), d.sampling_s"""

SENSOR_GAPS = _with(_SAMPLES) + """
SELECT sensor, gap_start, gap_end, minutes FROM (
    SELECT sensor, lag(ts) OVER (PARTITION BY sensor ORDER BY ts) AS gap_start, ts AS gap_end,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY sensor ORDER BY ts))) / 60000000.0 AS minutes
    FROM clean
) WHERE gap_start IS NOT NULL AND minutes > 60"""

ONLINE_SESSIONS = _with(_SAMPLES) + """
, marked AS (
    SELECT sensor, ts,
           CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS is_start
    FROM clean WINDOW w AS (PARTITION BY sensor ORDER BY ts)
),
numbered AS (SELECT sensor, ts, sum(is_start) OVER (PARTITION BY sensor ORDER BY ts) AS session FROM marked)
SELECT sensor, min(ts) AS session_start, max(ts) AS session_end, count(*) AS samples
FROM numbered GROUP BY sensor, session"""

LATE_ARRIVAL_COUNTS = """
WITH per_sample AS (
    SELECT sensor, ts, count(*) AS copies, min(received_at) AS first_received
    FROM sensor_readings GROUP BY sensor, ts
)
SELECT sensor, CAST(ts AS DATE) AS day, sum(copies) AS deliveries, count(*) AS samples,
       sum(copies) - count(*) AS repeats,
       sum(CASE WHEN epoch_us(first_received) - epoch_us(ts) > 3600000000 THEN 1 ELSE 0 END) AS late
FROM per_sample GROUP BY sensor, CAST(ts AS DATE)"""

STATION_DAILY_COVERAGE = _with(_STATIONS) + """
SELECT station, CAST(ts AS DATE) AS day, count(*) AS hours,
       count(*) - count(ref_no2) AS missing_no2, count(*) - count(ref_o3) AS missing_o3,
       count(*) - count(ref_co) AS missing_co,
       sum(CASE WHEN status = 'validated' THEN 1 ELSE 0 END) AS validated
FROM station_current WHERE period_min = 60 GROUP BY station, CAST(ts AS DATE)"""

_REVISION_PAIRS = f"""
per_key AS (
    SELECT station, ts, period_min,
           arg_min(struct_pack({", ".join(f"{c} := {_nan_null(c)}" for c in POLLUTANTS)}), published_at) AS f,
           arg_max(struct_pack({", ".join(f"{c} := {_nan_null(c)}" for c in POLLUTANTS)}), published_at) AS l,
           min(published_at) AS first_published, max(published_at) AS last_published,
           count(DISTINCT published_at) AS pubs
    FROM station_readings GROUP BY station, ts, period_min
)"""

STATION_REVISION_CHANGES = _with(_REVISION_PAIRS) + "\nUNION ALL\n".join(
    f"""SELECT station, ts, CAST(period_min AS INTEGER) AS period_min, '{c}' AS pollutant,
       f.{c} AS first_value, l.{c} AS last_value, first_published, last_published
FROM per_key WHERE pubs > 1 AND f.{c} IS DISTINCT FROM l.{c}"""
    for c in POLLUTANTS
)

COLOCATION_OVERLAPS = """
SELECT a.sensor, a.colocation_id AS colocation_a, b.colocation_id AS colocation_b,
       a.station = b.station AS same_station, greatest(a.valid_from, b.valid_from) AS overlap_start
FROM colocations a JOIN colocations b
  ON a.sensor = b.sensor AND a.colocation_id < b.colocation_id
 AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)
 AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)"""

FLEET_LATEST_STATUS = _with(_SAMPLES) + r"""
, latest AS (SELECT sensor, max(ts) AS last_ts, count(*) AS samples FROM clean GROUP BY sensor),
placement AS (
    SELECT sensor, arg_max(station, struct_pack(valid_from := valid_from, id := colocation_id)) AS station
    FROM colocations WHERE valid_to IS NULL GROUP BY sensor
)
SELECT s.sensor, s.model, l.last_ts, coalesce(l.samples, 0) AS samples, p.station,
       nullif(regexp_replace(s.notes, '^\s+|\s+$', '', 'g'), '') AS notes
FROM sensors s LEFT JOIN latest l ON l.sensor = s.sensor LEFT JOIN placement p ON p.sensor = s.sensor"""

STUCK_CHANNEL_RUNS = _with(_SAMPLES) + f"""
, long_values AS (
    {" UNION ALL ".join(f"SELECT sensor, ts, '{c}' AS field, {c} AS value FROM clean" for c in ELECTRODES)}
),
marked AS (
    SELECT sensor, field, ts, value,
           CASE WHEN value IS NULL OR lag(value) OVER w IS NULL OR value <> lag(value) OVER w
                THEN 1 ELSE 0 END AS change
    FROM long_values WINDOW w AS (PARTITION BY sensor, field ORDER BY ts)
),
numbered AS (
    SELECT *, sum(change) OVER (PARTITION BY sensor, field ORDER BY ts) AS run FROM marked
)
SELECT sensor, field, min(ts) AS run_start, max(ts) AS run_end, first(value) AS value, count(*) AS length
FROM numbered WHERE value IS NOT NULL GROUP BY sensor, field, run HAVING count(*) >= 30"""

SENSOR_RANGE_FLAG_COUNTS = _with(_SAMPLES) + "\nUNION ALL\n".join(
    f"""SELECT sensor, '{c}' AS field, count({c}) AS checked,
       count(*) FILTER (WHERE {c} < {PLAUSIBLE_RANGES[c][0]} OR {c} > {PLAUSIBLE_RANGES[c][1]}) AS flagged,
       CASE WHEN count({c}) > 0 THEN count(*) FILTER (WHERE {c} < {PLAUSIBLE_RANGES[c][0]} OR {c} > {PLAUSIBLE_RANGES[c][1]}) / count({c}) END AS share
FROM clean GROUP BY sensor"""
    for c in ELECTRODES
)

_ORIGIN_US = "epoch_us(TIMESTAMPTZ '2025-06-02 00:00:00+00')"


def _bucket_sql(ts: str, width_min: int) -> str:
    w = width_min * 60_000_000
    return f"make_timestamp(epoch_us({ts}) - (((epoch_us({ts}) - {_ORIGIN_US}) % {w}) + {w}) % {w})"


RESAMPLE_MEAN_70 = _with(_SAMPLES) + f"""
SELECT sensor, {_bucket_sql("ts", 70)}::TIMESTAMPTZ AS bucket, count(*) AS n, {_list(LINEAR_FEATURES, "avg({c}) AS {c}")}
FROM clean GROUP BY ALL"""

RESAMPLE_STATION_MINUTES_70 = _with(_STATIONS) + f"""
SELECT station, {_bucket_sql("ts", 70)}::TIMESTAMPTZ AS bucket, count(*) AS n,
       avg(ref_no2) AS ref_no2, avg(ref_no) AS ref_no, avg(ref_o3) AS ref_o3
FROM station_current WHERE period_min = 1 GROUP BY ALL"""

_EXPORT_STATUS = r"""
x_lines AS (SELECT file, line_no, regexp_replace(line, '\s+$', '') AS text FROM export_lines),
x_headers AS (SELECT file, text AS header, string_split(text, ';') AS hcells FROM x_lines WHERE line_no = 1),
x_pre AS (
    SELECT l.file, l.line_no, l.text, h.header, h.hcells, string_split(l.text, ';') AS cells,
           string_split(l.text, ';')[1] AS dt_text,
           CASE WHEN l.line_no = 1 THEN 'header'
                WHEN l.text = '' OR starts_with(l.text, '#') OR l.text = h.header THEN 'ignored'
                WHEN len(string_split(l.text, ';')) <> len(h.hcells) THEN 'malformed' END AS pre
    FROM x_lines l LEFT JOIN x_headers h ON h.file = l.file
),
x_ranked AS (
    SELECT *, min(line_no) OVER (PARTITION BY file, dt_text, pre IS NULL) AS first_line,
           try_strptime(dt_text, '%d.%m.%Y %H:%M') AS ts0,
           list_slice(cells, 2, len(cells)) AS vals, list_slice(hcells, 2, len(hcells)) AS fields
    FROM x_pre
),
x_status AS (
    SELECT file, regexp_extract(file, '([^/]+)/[^/]+$', 1) AS sensor, line_no, fields, vals,
           CASE WHEN pre IS NOT NULL THEN pre
                WHEN line_no <> first_line THEN 'duplicate'
                WHEN dt_text = '' OR ts0 IS NULL THEN 'unparsable'
                WHEN len(list_filter(vals, lambda v: TRY_CAST(v AS DOUBLE) = -999)) > 0 THEN 'sentinel'
                ELSE 'kept' END AS status,
           CAST(ts0 AS TIMESTAMPTZ) AS ts
    FROM x_ranked
),
x_readings AS (
    SELECT file, sensor, line_no, ts, field,
           CASE WHEN lower(trim(cell)) = 'nan' OR isnan(TRY_CAST(cell AS DOUBLE)) THEN NULL
                ELSE TRY_CAST(cell AS DOUBLE) END AS value
    FROM (SELECT file, sensor, line_no, ts, unnest(fields) AS field, unnest(vals) AS cell
          FROM x_status WHERE status = 'kept')
)"""

EXPORT_READINGS = _with(_EXPORT_STATUS) + "SELECT * FROM x_readings"

EXPORT_READINGS_IN_SPAN = _with(_EXPORT_STATUS) + """
SELECT * FROM x_readings
WHERE ts > TIMESTAMPTZ '2025-06-10 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-06-12 00:00:00+00'"""

EXPORT_FILE_AUDIT = _with(_EXPORT_STATUS) + """
SELECT file, sensor, count(*) AS lines,
       count(*) FILTER (WHERE status = 'ignored') AS ignored,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE status = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE status = 'sentinel') AS sentinel,
       count(*) FILTER (WHERE status = 'kept') AS kept
FROM x_status GROUP BY file, sensor"""

MERGED_SENSOR_READINGS = _with(_SAMPLES, _EXPORT_STATUS) + f"""
, x_wide AS (
    SELECT file, sensor, line_no, ts,
           {_list(LINEAR_FEATURES, "max(CASE WHEN field = '{c}' THEN value END) AS {c}")}
    FROM x_readings WHERE field IN ({_list(CHANNELS, "'{c}'")})
    GROUP BY file, sensor, line_no, ts
),
x_best AS (
    SELECT sensor, ts, arg_min(struct_pack({_list(LINEAR_FEATURES, "{c} := {c}")}), file) AS v
    FROM x_wide GROUP BY sensor, ts
)
SELECT sensor, ts, 'feed' AS source, received_at, {_list(LINEAR_FEATURES)} FROM clean
UNION ALL
SELECT b.sensor, b.ts, 'export' AS source, CAST(NULL AS TIMESTAMPTZ) AS received_at,
       {_list(LINEAR_FEATURES, "b.v.{c}")}
FROM x_best b
WHERE b.sensor IN (SELECT sensor FROM sensors)
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.sensor = b.sensor AND c.ts = b.ts)"""


def _correlation_sql(masked: bool) -> str:
    fields = list(CORRELATION_FIELDS)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in CHANNELS)
    stations_complete = " AND ".join(f"{c} IS NOT NULL" for c in POLLUTANTS)

    def cell(c):
        if masked and c in PLAUSIBLE_RANGES:
            lo, hi = PLAUSIBLE_RANGES[c]
            return f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN {c} END AS {c}"
        return c

    pairs = []
    for x in fields:
        for y in fields:
            pairs.append(
                f"""SELECT sensor, '{x}' AS x, '{y}' AS y,
       CASE WHEN isnan(corr({y}, {x})) THEN NULL ELSE corr({y}, {x}) END AS r,
       regr_count({y}, {x}) AS n FROM corr_set GROUP BY sensor"""
            )
    return _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED) + f"""
, c_in AS (SELECT sensor, hour, {_list(CHANNELS)} FROM hourly WHERE {complete}),
c_targets AS (
    SELECT station, ts AS hour, {_list(POLLUTANTS)} FROM station_current
    WHERE period_min = 60 AND {stations_complete}
),
c_joined AS (
    SELECT i.sensor, i.hour, {_list(CHANNELS, "i.{c}")},
           i.raw_adc_no2_w - i.raw_adc_no2_a AS no2_w_a,
           i.raw_adc_no_w - i.raw_adc_no_a AS no_w_a,
           i.raw_adc_o3_w - i.raw_adc_o3_a AS o3_w_a,
           {_list(POLLUTANTS, "t.{c}")}
    FROM c_in i
    JOIN placed p ON p.sensor = i.sensor AND p.hour = i.hour
    JOIN c_targets t ON t.station = p.station AND t.hour = i.hour
),
corr_set AS (SELECT sensor, {", ".join(cell(c) for c in fields)} FROM c_joined)
""" + "\nUNION ALL\n".join(pairs)


CORRELATION_MATRIX = _correlation_sql(False)
QC_CORRELATION_MATRIX = _correlation_sql(True)

CROSS_CORRELATION = f"""
SELECT * FROM ({CORRELATION_MATRIX})
WHERE x IN ({_list(CROSS_ROWS, "'{c}'")}) AND y IN ({_list(CROSS_COLUMNS, "'{c}'")})"""

DAILY_RESIDUAL_DRIFT = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED, _calibration_cte("ref_no2")) + """
, daily AS (
    SELECT sensor, CAST(hour AS DATE) AS day, count(*) AS hours, avg(target - no2_w_a) AS mean,
           CASE WHEN count(*) >= 2 THEN stddev_pop(target - no2_w_a) END AS sd
    FROM calib GROUP BY sensor, CAST(hour AS DATE)
)
SELECT sensor, day, hours, mean, sd, mean - lag(mean) OVER (PARTITION BY sensor ORDER BY day) AS change
FROM daily"""

ROLLING_CORRELATION = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED, _calibration_cte("ref_no2")) + """
, days AS (SELECT DISTINCT sensor, CAST(hour AS DATE) AS day FROM calib)
SELECT d.sensor, d.day, count(*) AS n,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(c.target, c.no2_w_a)) THEN corr(c.target, c.no2_w_a) END AS r
FROM days d JOIN calib c
  ON c.sensor = d.sensor AND CAST(c.hour AS DATE) BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.sensor, d.day"""

_SPLIT = """
split_set AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY sensor ORDER BY hour)
                        > count(*) OVER (PARTITION BY sensor) - ceil(count(*) OVER (PARTITION BY sensor) * 0.2)
                   THEN 'test' ELSE 'train' END AS split
    FROM calib
)"""

CHRONOLOGICAL_SPLIT = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED, _calibration_cte("ref_no2"), _SPLIT) + """
SELECT sensor, hour, split FROM split_set"""

_MODEL_FEATURES = list(LINEAR_FEATURES) + ["no2_w_a", "no_w_a", "o3_w_a"]

_KNN = f"""
knn_pairs AS (
    SELECT q.sensor, q.hour, q.target AS truth, t.hour AS train_hour, t.target AS train_target,
           sqrt({" + ".join(f"(q.{c} - t.{c}) * (q.{c} - t.{c})" for c in _MODEL_FEATURES)}) AS dist
    FROM split_set q JOIN split_set t ON t.sensor = q.sensor AND t.split = 'train'
    WHERE q.split = 'test'
),
knn_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sensor, hour ORDER BY dist, train_hour) AS rn FROM knn_pairs
),
knn AS (
    SELECT sensor, hour, any_value(truth) AS truth, avg(train_target) AS prediction
    FROM knn_ranked WHERE rn <= 5 GROUP BY sensor, hour
)"""

KNN_CALIBRATION = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED, _calibration_cte("ref_no2"), _SPLIT, _KNN) + """
SELECT sensor, hour, truth, prediction FROM knn"""

SERIES_OVERVIEW = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED, _calibration_cte("ref_no2")) + "\nUNION ALL\n".join(
    [
        f"""SELECT sensor, hour, '{f}' AS field, {f} AS value,
       {"'%'" if "sht_humid" in f else "'°C'" if "sht_temp" in f else "'mV'" if "w_a" in f else "NULL"} AS unit
FROM calib"""
        for f in _MODEL_FEATURES
    ]
    + ["SELECT sensor, hour, 'ref_no2' AS field, target AS value, 'ppm' AS unit FROM calib"]
)

CLEAN_SENSOR_GAS_CLIMATE = _with(_SAMPLES) + f"SELECT sensor, ts, received_at, {_list(LINEAR_FEATURES)} FROM clean"

STREAM_HOURLY_SENSOR_MEANS = _with(_SAMPLES) + f"""
, counted AS (
    SELECT sensor, date_trunc('hour', ts) AS hour, received_at < date_trunc('hour', ts) + INTERVAL 7 HOUR AS on_time,
           {_list(LINEAR_FEATURES)}
    FROM clean
)
SELECT sensor, hour, count(*) FILTER (WHERE on_time) AS n, count(*) FILTER (WHERE NOT on_time) AS late,
       (SELECT max(received_at) FROM sensor_readings) < hour + INTERVAL 7 HOUR AS open,
       {_list(LINEAR_FEATURES, "avg({c}) FILTER (WHERE on_time) AS {c}")}
FROM counted GROUP BY sensor, hour HAVING count(*) FILTER (WHERE on_time) > 0"""

VALIDATED_RUNS = f"""
WITH known AS (SELECT [{_list(CHANNELS + POLLUTANTS, "'{c}'")}] AS names),
placed AS (
    SELECT r.run_id, arg_max(c.station, struct_pack(f := c.valid_from, i := c.colocation_id)) AS placed_station
    FROM run_configs r JOIN colocations c
      ON c.sensor = r.sensor AND c.valid_from <= r.start_time AND (c.valid_to IS NULL OR r.start_time < c.valid_to)
    GROUP BY r.run_id
)
SELECT r.run_id, r.experiment, r.sensor, coalesce(r.station, p.placed_station) AS station,
       reason IS NULL AS valid, reason
FROM (
    SELECT r.*,
           CASE WHEN r.sensor NOT IN (SELECT sensor FROM sensors) THEN 'unknown_sensor'
                WHEN r.start_time >= r.stop_time THEN 'reversed_range'
                WHEN len(list_filter(r.inputs, lambda f: f IS NULL OR NOT list_contains(k.names, f))) > 0
                  OR len(list_filter(r.targets, lambda f: f IS NULL OR NOT list_contains(k.names, f))) > 0 THEN 'unknown_field'
                WHEN len(list_distinct(r.inputs)) < len(r.inputs) OR len(list_distinct(r.targets)) < len(r.targets) THEN 'repeated_field'
                WHEN r.station IS NULL AND p.placed_station IS NULL THEN 'no_station'
           END AS reason
    FROM run_configs r CROSS JOIN known k LEFT JOIN placed p ON p.run_id = r.run_id
) r LEFT JOIN placed p ON p.run_id = r.run_id"""

# Drift alerts with the default baseline of 7 days, 3 standard errors and runs of 3 days.
SENSOR_DRIFT_ALERTS = _with(_SAMPLES, _HOURLY, _STATIONS, _PLACED, _calibration_cte("ref_no2")) + """
, gaps AS (
    SELECT sensor, CAST(hour AS DATE) AS day, target - no2_w_a AS gap,
           min(CAST(hour AS DATE)) OVER (PARTITION BY sensor) AS first_day
    FROM calib
),
base AS (
    SELECT sensor, avg(gap) AS base_mean, stddev_pop(gap) AS base_sd
    FROM gaps WHERE day < first_day + INTERVAL 7 DAY GROUP BY sensor
),
days AS (
    SELECT g.sensor, g.day, avg(g.gap) - any_value(b.base_mean) AS shift,
           (avg(g.gap) - any_value(b.base_mean)) / (any_value(b.base_sd) / sqrt(count(*))) AS z
    FROM gaps g JOIN base b ON b.sensor = g.sensor
    WHERE g.day >= g.first_day + INTERVAL 7 DAY AND b.base_sd > 0
    GROUP BY g.sensor, g.day
),
flagged AS (
    SELECT *, CASE WHEN z > 0 THEN 'up' ELSE 'down' END AS direction FROM days WHERE abs(z) > 3
),
islands AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY sensor, direction ORDER BY day) AS INTEGER) AS run
    FROM flagged
)
SELECT sensor, min(day) AS first_day, max(day) AS last_day, count(*) AS days, direction,
       avg(shift) AS mean_shift, max(abs(z)) AS max_z
FROM islands GROUP BY sensor, direction, run HAVING count(*) >= 3"""

EXPORT_BACKFILL_AUDIT = _with(_SAMPLES, _EXPORT_STATUS) + f"""
, x_keys AS (
    SELECT DISTINCT sensor, ts FROM x_readings
    WHERE field IN ({_list(CHANNELS, "'{c}'")}) AND sensor IN (SELECT sensor FROM sensors)
),
x_days AS (SELECT DISTINCT sensor, CAST(ts AS DATE) AS day FROM x_keys),
feed_daily AS (
    SELECT c.sensor, CAST(c.ts AS DATE) AS day, count(*) AS feed_samples
    FROM clean c GROUP BY c.sensor, CAST(c.ts AS DATE)
),
x_daily AS (
    SELECT x.sensor, CAST(x.ts AS DATE) AS day, count(*) AS export_samples,
           count(*) FILTER (WHERE c.ts IS NULL) AS added
    FROM x_keys x LEFT JOIN clean c ON c.sensor = x.sensor AND c.ts = x.ts
    GROUP BY x.sensor, CAST(x.ts AS DATE)
)
SELECT d.sensor, d.day, coalesce(f.feed_samples, 0) AS feed_samples, x.export_samples, x.added,
       x.export_samples - x.added AS already_in_feed
FROM x_days d JOIN x_daily x ON x.sensor = d.sensor AND x.day = d.day
LEFT JOIN feed_daily f ON f.sensor = d.sensor AND f.day = d.day"""

HOURLY_STORE = _with(_SAMPLES, _HOURLY) + f"""
, news AS (
    SELECT sensor, date_trunc('hour', ts) AS hour, CAST(max(received_at) AS DATE) AS updated_on
    FROM clean GROUP BY sensor, date_trunc('hour', ts)
)
SELECT sensor, hour, updated_on, n, {_list(LINEAR_FEATURES)} FROM hourly JOIN news USING (sensor, hour)"""


SENSOR_SWAPS = _with(_SAMPLES, _HOURLY, _STATIONS) + """
, entries AS (
    SELECT sensor, placed_at, arg_max(station, entry_id) AS station FROM placement_log GROUP BY sensor, placed_at
),
moves AS (
    SELECT * FROM (SELECT *, lag(station) OVER w AS before FROM entries WINDOW w AS (PARTITION BY sensor ORDER BY placed_at))
    WHERE station IS DISTINCT FROM before
),
stays AS (SELECT *, lead(placed_at) OVER (PARTITION BY sensor ORDER BY placed_at) AS left_at FROM moves),
pairs AS (
    SELECT s.sensor, s.placed_at, h.raw_adc_no2_w - h.raw_adc_no2_a AS x, c.ref_no2 AS y
    FROM stays s
    JOIN hourly h ON h.sensor = s.sensor AND s.placed_at <= h.hour AND (s.left_at IS NULL OR h.hour < s.left_at)
    JOIN station_current c ON c.station = s.station AND c.ts = h.hour AND c.period_min = 60
    WHERE h.raw_adc_no2_w BETWEEN 170 AND 258 AND h.raw_adc_no2_a BETWEEN 217 AND 246 AND c.ref_no2 IS NOT NULL
),
measured AS (
    SELECT sensor, placed_at, station, coalesce(n, 0) AS n, r
    FROM stays LEFT JOIN (
        SELECT sensor, placed_at, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
        FROM pairs GROUP BY sensor, placed_at
    ) USING (sensor, placed_at)
)
SELECT * FROM (
    SELECT sensor, placed_at, station, n, r, lag(station) OVER w AS previous_station, lag(n) OVER w AS previous_n, lag(r) OVER w AS previous_r
    FROM measured WINDOW w AS (PARTITION BY sensor ORDER BY placed_at)
) WHERE previous_r - r >= 0.2 AND n >= 24 AND previous_n >= 24"""
