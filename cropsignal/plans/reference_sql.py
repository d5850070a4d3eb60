"""Reference SQL (DuckDB dialect) for jobs whose result SQL states exactly.

Each constant computes one job's table from the input tables registered as
views under their names (``weather_feed``, ``geo_regions``,
``producer_countries``, ``crop_metrics``, ``region_boundaries``). The tests
run them with DuckDB and compare with the Spark jobs; they are written
independently of the DataFrame code, as plain SQL over the raw tables.
"""

from __future__ import annotations

# --- shared common table expressions ----------------------------------------
_NORMALIZED = r"""
normalized AS (
  SELECT CAST(substr(date, 1, 10) AS DATE) AS date,
         CAST(substr(date_release, 1, 10) AS DATE) AS date_release,
         CASE WHEN regexp_full_match(trim(year_market), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN CAST(trim(year_market) AS DOUBLE) END AS year_market,
         param, lower(geo) AS geo, value, substr(lower(geo), 1, 3) AS country_code
  FROM weather_feed
  WHERE date IS NOT NULL AND date_release IS NOT NULL AND param IS NOT NULL
    AND geo IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))"""

_PREPARED = _NORMALIZED + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, geo, param
                               ORDER BY date_release DESC, value DESC,
                                        year_market DESC NULLS LAST) AS rn
  FROM normalized),
prepared AS (
  SELECT date, date_release, year_market, param, geo, value, country_code
  FROM ranked WHERE rn = 1),
as_of AS (SELECT max(date_release) AS as_of FROM normalized)"""

_GEO_DAILY = _PREPARED + r""",
lookup AS (
  SELECT geo, geo_label, 'region' AS geo_level, CAST(region_weight AS DOUBLE) AS geo_weight
  FROM geo_regions
  UNION ALL
  SELECT country_code, country_label, 'country', 100.0 FROM producer_countries),
geo_daily AS (
  SELECT p.date, p.date_release, p.year_market, p.country_code, pc.country_label,
         pc.iso_alpha3, p.geo, l.geo_label, l.geo_level, l.geo_weight, p.param, p.value,
         CASE WHEN p.date > (SELECT as_of FROM as_of) THEN 'forecast' ELSE 'actual' END
           AS period
  FROM prepared p
  JOIN lookup l ON p.geo = l.geo
  LEFT JOIN producer_countries pc ON pc.country_code = p.country_code)"""

_COUNTRY_DAILY = _GEO_DAILY + r""",
rolled AS (
  SELECT date, country_code, param, max(date_release) AS date_release,
         max(year_market) AS year_market,
         CASE WHEN sum(geo_weight) > 0 THEN sum(value * geo_weight) / sum(geo_weight)
              ELSE avg(value) END AS value
  FROM geo_daily WHERE geo_level = 'region'
  GROUP BY date, country_code, param),
gap_filled AS (
  SELECT r.* FROM rolled r
  WHERE NOT EXISTS (SELECT 1 FROM geo_daily g
                    WHERE g.geo_level = 'country' AND g.date = r.date
                      AND g.country_code = r.country_code AND g.param = r.param)),
country_daily AS (
  SELECT date, date_release, year_market, country_code, country_label, iso_alpha3, geo,
         geo_label, geo_level, geo_weight, param, value, period
  FROM geo_daily WHERE geo_level = 'country'
  UNION ALL
  SELECT f.date, f.date_release, f.year_market, f.country_code, pc.country_label,
         pc.iso_alpha3, f.country_code, pc.country_label, 'country', 100.0, f.param, f.value,
         CASE WHEN f.date > (SELECT as_of FROM as_of) THEN 'forecast' ELSE 'actual' END
  FROM gap_filled f LEFT JOIN producer_countries pc USING (country_code))"""

_BELT = _COUNTRY_DAILY + r""",
belt AS (
  SELECT c.date, max(c.date_release) AS date_release, c.param,
         CASE WHEN sum(p.country_weight) > 0
              THEN sum(c.value * p.country_weight) / sum(p.country_weight)
              ELSE avg(c.value) END AS value,
         CASE WHEN c.date > (SELECT as_of FROM as_of) THEN 'forecast' ELSE 'actual' END
           AS period
  FROM country_daily c JOIN producer_countries p USING (country_code)
  GROUP BY c.date, c.param)"""

_SERIES = _BELT + r""",
series AS (
  SELECT 'all' AS scope, date, param, value, period FROM belt
  UNION ALL SELECT country_code, date, param, value, period FROM country_daily
  UNION ALL SELECT geo, date, param, value, period FROM geo_daily WHERE geo_level = 'region')"""

# Default snapshot (7-day window against the same dates last year).
_SNAPSHOT = _GEO_DAILY + r""",
actual AS (SELECT * FROM geo_daily WHERE period = 'actual'),
anchor AS (
  SELECT geo, param, max(date) AS l, arg_max(value, date) AS latest_value
  FROM actual GROUP BY geo, param),
srows AS (
  SELECT a.geo, a.param, a.date, a.value, n.l,
         regexp_extract(a.param, '^([^-]*)-([^-]*)_([^-_]*)-(.*)$', 3) = 'sum' AS is_sum
  FROM actual a JOIN anchor n USING (geo, param)),
win AS (
  SELECT geo, param, any_value(l) AS l, any_value(is_sum) AS is_sum,
         sum(value) FILTER (WHERE date BETWEEN l - 6 AND l) AS ws,
         count(*) FILTER (WHERE date BETWEEN l - 6 AND l) AS wn,
         sum(value) FILTER (WHERE date BETWEEN CAST((l - 6) - INTERVAL 1 YEAR AS DATE)
                                           AND CAST(l - INTERVAL 1 YEAR AS DATE)) AS ls,
         count(*) FILTER (WHERE date BETWEEN CAST((l - 6) - INTERVAL 1 YEAR AS DATE)
                                         AND CAST(l - INTERVAL 1 YEAR AS DATE)) AS ln
  FROM srows GROUP BY geo, param),
wv AS (
  SELECT *, CASE WHEN is_sum THEN ws ELSE ws / wn END AS window_mean,
         CASE WHEN ln >= 7 THEN CASE WHEN is_sum THEN ls ELSE ls / ln END END
           AS reference_mean
  FROM win),
window_days AS (
  SELECT geo, param, strftime(date, '%m-%d') AS md FROM srows WHERE date BETWEEN l - 6 AND l),
samples AS (
  SELECT r.geo, r.param, year(r.date) AS y, count(*) AS matched_rows,
         CASE WHEN any_value(r.is_sum) THEN sum(r.value) ELSE avg(r.value) END AS sample
  FROM srows r JOIN window_days w
    ON r.geo = w.geo AND r.param = w.param AND strftime(r.date, '%m-%d') = w.md
  WHERE year(r.date) < year(r.l)
  GROUP BY r.geo, r.param, year(r.date)),
prev AS (
  SELECT geo, param,
         sum(value) FILTER (WHERE date BETWEEN l - 13 AND l - 7) AS ps,
         count(*) FILTER (WHERE date BETWEEN l - 13 AND l - 7) AS pn
  FROM srows GROUP BY geo, param),
runs AS (
  SELECT geo, param, date AS run_end, l, is_sum,
         min(date) OVER w AS run_start, count(*) OVER w AS n, sum(value) OVER w AS tot
  FROM srows
  WINDOW w AS (PARTITION BY geo, param ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
rolling AS (
  SELECT geo, param, run_start, run_end,
         CASE WHEN is_sum THEN tot ELSE tot / n END AS sample
  FROM runs WHERE n = 7 AND run_end < l - 6),
family AS (
  SELECT DISTINCT param,
         CASE WHEN regexp_extract(param, '^([^-]*)-([^-]*)_([^-_]*)-(.*)$', 2) = 't2m'
                THEN 'temperature'
              WHEN regexp_extract(param, '^([^-]*)-([^-]*)_([^-_]*)-(.*)$', 2)
                IN ('tp', 'prcp', 'precip', 'rain') THEN 'precipitation'
              ELSE 'other' END AS family
  FROM geo_daily),
series_attrs AS (SELECT DISTINCT geo, geo_level, country_code, geo_weight FROM geo_daily)"""


def _scored(samples: str, reference: str) -> str:
    """Score every series from a sample table and a reference expression.

    ``reference`` may use ``v`` (window values: window_mean, reference_mean
    of last year, ps/pn of the previous window) and ``m`` (sample summary:
    n, std, pct, mean_sample).
    """
    return f""",
summary AS (
  SELECT s.geo, s.param, count(*) AS n, stddev_pop(s.sample) AS std,
         avg(CASE WHEN s.sample < v.window_mean THEN 1.0 ELSE 0.0 END) * 100 AS pct,
         avg(s.sample) AS mean_sample
  FROM {samples} s JOIN wv v USING (geo, param) GROUP BY s.geo, s.param),
scored AS (
  SELECT v.geo, v.param, v.window_mean, {reference} AS reference_mean,
         v.window_mean - ({reference}) AS anomaly,
         CASE WHEN coalesce(m.n, 0) > 1 THEN greatest(m.std, 0.18) ELSE 0.18 END AS spread,
         CASE WHEN coalesce(m.n, 0) > 0 THEN m.pct END AS percentile,
         CAST(coalesce(m.n, 0) AS INTEGER) AS history_years
  FROM wv v LEFT JOIN summary m USING (geo, param) LEFT JOIN prev p USING (geo, param)),
snapshot AS (
  SELECT s.geo, s.param, g.geo_level, g.country_code, g.geo_weight, a.latest_value,
         s.window_mean, 7 AS window_days, s.reference_mean, s.anomaly,
         s.anomaly / s.spread AS zscore, abs(s.anomaly / s.spread) AS abs_zscore,
         s.percentile, s.history_years,
         CASE WHEN s.anomaly IS NULL THEN 'No signal'
              WHEN s.anomaly / s.spread >= 1.8 THEN
                CASE WHEN f.family = 'precipitation' THEN 'Wet stress' ELSE 'Heat stress' END
              WHEN s.anomaly / s.spread >= 1.0 THEN
                CASE WHEN f.family = 'precipitation' THEN 'Wet watch' ELSE 'Warm watch' END
              WHEN s.anomaly / s.spread <= -1.8 THEN
                CASE WHEN f.family = 'precipitation' THEN 'Dry stress' ELSE 'Cool stress' END
              WHEN s.anomaly / s.spread <= -1.0 THEN
                CASE WHEN f.family = 'precipitation' THEN 'Dry watch' ELSE 'Cool watch' END
              ELSE 'Normal' END AS issue_flag
  FROM scored s JOIN anchor a USING (geo, param) JOIN series_attrs g USING (geo)
  JOIN family f USING (param))"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body


# --- one constant per job ------------------------------------------------------
FEED_SCAN = ("SELECT date, date_release, year_market, param, geo, value "
             "FROM weather_feed")
FEED_NORMALIZE = _with(_NORMALIZED, "SELECT * FROM normalized")
LATEST_RELEASE = _with(_PREPARED, "SELECT * FROM prepared")
AS_OF_DATE = _with(_PREPARED, "SELECT as_of FROM as_of")
GEO_ENRICH = _with(_GEO_DAILY, "SELECT * FROM geo_daily")
COUNTRY_ROLLUP = _with(_COUNTRY_DAILY, "SELECT * FROM rolled")
COUNTRY_GAP_FILL = _with(_COUNTRY_DAILY, "SELECT * FROM gap_filled")
COUNTRY_DAILY = _with(_COUNTRY_DAILY, "SELECT * FROM country_daily")
BELT_ROLLUP = _with(_BELT, "SELECT date, date_release, param, value, period FROM belt")
_LAST_YEAR = _SNAPSHOT + _scored("samples", "v.reference_mean")
_PREVIOUS = _SNAPSHOT + _scored(
    "rolling", "CASE WHEN p.pn >= 7 THEN CASE WHEN v.is_sum THEN p.ps ELSE p.ps / p.pn END END")
_SEASONAL = _SNAPSHOT + _scored("samples", "m.mean_sample")

SNAPSHOT_SAME_PERIOD_LAST_YEAR = _with(_LAST_YEAR, "SELECT * FROM snapshot")
SNAPSHOT_PREVIOUS_WINDOW = _with(_PREVIOUS, "SELECT * FROM snapshot")
SNAPSHOT_SEASONAL_NORMAL = _with(_SEASONAL, "SELECT * FROM snapshot")
ROLLING_DISTRIBUTION = _with(_SNAPSHOT, "SELECT * FROM rolling")
SERIES_ANCHOR = _with(_SNAPSHOT, "SELECT geo, param, l AS last_date, latest_value FROM anchor")
TRAILING_WINDOW = _with(_SNAPSHOT, """
SELECT geo, param, l - 6 AS window_start, CAST(wn AS INTEGER) AS window_rows,
       window_mean AS window_value FROM wv""")
BASELINE_LAST_YEAR = _with(_SNAPSHOT, """
SELECT geo, param, CAST((l - 6) - INTERVAL 1 YEAR AS DATE) AS prior_start,
       CAST(l - INTERVAL 1 YEAR AS DATE) AS prior_end, CAST(ln AS INTEGER) AS prior_rows,
       reference_mean FROM wv""")
SEASONAL_DISTRIBUTION = _with(_SNAPSHOT, """
SELECT geo, param, CAST(y AS INTEGER) AS year, CAST(matched_rows AS INTEGER) AS matched_rows,
       sample FROM samples""")
GEO_DIMENSION = """
SELECT country_code AS geo, country_label AS geo_label, 'country' AS geo_level,
       100.0 AS geo_weight, country_code, country_label, iso_alpha3, country_weight,
       CAST(position AS BIGINT) AS position
FROM producer_countries
UNION ALL
SELECT r.geo, r.geo_label, 'region', CAST(r.region_weight AS DOUBLE), r.country_code,
       p.country_label, p.iso_alpha3, p.country_weight, CAST(r.position AS BIGINT)
FROM geo_regions r LEFT JOIN producer_countries p USING (country_code)"""
FEED_REJECTS = """
SELECT * FROM (
  SELECT date, date_release, year_market, param, geo, value, ingested_at,
         CASE WHEN date IS NULL THEN 'missing_date'
              WHEN date_release IS NULL THEN 'missing_release'
              WHEN param IS NULL THEN 'missing_param'
              WHEN geo IS NULL THEN 'missing_geo'
              WHEN value IS NULL OR isnan(value) THEN 'missing_value'
              WHEN lower(geo) NOT IN (SELECT geo FROM geo_regions
                                      UNION SELECT country_code FROM producer_countries)
                THEN 'unknown_geo' END AS reason
  FROM weather_feed) WHERE reason IS NOT NULL"""
MONTHLY_MEAN = _with(_SERIES, """
SELECT scope, param, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(count(*) AS INTEGER) AS day_count, avg(value) AS monthly_mean
FROM series WHERE period = 'actual' GROUP BY ALL""")
DAILY_CLIMATOLOGY = _with(_SERIES, """
SELECT scope, param, strftime(date, '%m-%d') AS month_day, count(*) AS sample_count,
       avg(value) AS clim_mean, quantile_cont(value, 0.1) AS clim_p10,
       quantile_cont(value, 0.9) AS clim_p90
FROM series WHERE year(date) < year((SELECT as_of FROM as_of)) GROUP BY ALL""")
BOUNDARY_SCAN = """
SELECT r.geo, b.file_name, f.geometry.type AS geometry_type,
       f.geometry.coordinates AS coordinates
FROM (SELECT file_name, unnest(features) AS f FROM region_boundaries) b
JOIN geo_regions r ON r.boundary_name = b.f.properties.shapeName"""
MAPPABLE_REGIONS = f"""
SELECT geo, count(*) AS feature_count,
       count(*) FILTER (WHERE geometry_type = 'Polygon') AS polygon_features,
       count(*) FILTER (WHERE geometry_type = 'MultiPolygon') AS multipolygon_features
FROM ({BOUNDARY_SCAN}) GROUP BY geo"""

_CONTEXT = _SERIES + r""",
clim AS (
  SELECT scope, param, strftime(date, '%m-%d') AS md, avg(value) AS m,
         quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.9) AS p90
  FROM series WHERE year(date) < year((SELECT as_of FROM as_of)) GROUP BY ALL),
sliced AS (
  SELECT * FROM series
  WHERE date BETWEEN (SELECT as_of FROM as_of) - 120 AND (SELECT as_of FROM as_of) + 15),
history AS (
  SELECT scope, param, date AS hist_date, value AS hist_value,
         CAST(date + INTERVAL 1 YEAR AS DATE) AS shifted
  FROM series WHERE year(date) < year((SELECT as_of FROM as_of))),
lagged AS (
  SELECT scope, param, date,
         CASE WHEN count(value) OVER w = 7 THEN avg(value) OVER w END AS lagged_mean
  FROM series
  WINDOW w AS (PARTITION BY scope, param ORDER BY date
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

LAST_YEAR_DAILY = _with(_CONTEXT, """
SELECT s.scope, s.param, s.date, s.value, h.hist_date AS last_year_date,
       h.hist_value AS last_year_value
FROM series s LEFT JOIN history h
  ON h.scope = s.scope AND h.param = s.param AND h.shifted = s.date""")
LAGGED_ROLLING_MEAN = _with(_CONTEXT, "SELECT * FROM lagged")
RECENT_CONTEXT_SAME_PERIOD_LAST_YEAR = _with(_CONTEXT, """
SELECT s.scope, s.param, s.date, s.value, s.period, strftime(s.date, '%m-%d') AS month_day,
       h.hist_value AS reference_mean, c.p10 AS reference_low, c.p90 AS reference_high
FROM sliced s
LEFT JOIN clim c ON c.scope = s.scope AND c.param = s.param
                AND c.md = strftime(s.date, '%m-%d')
LEFT JOIN history h ON h.scope = s.scope AND h.param = s.param AND h.shifted = s.date""")
RECENT_CONTEXT_SEASONAL_NORMAL = _with(_CONTEXT, """
SELECT s.scope, s.param, s.date, s.value, s.period, strftime(s.date, '%m-%d') AS month_day,
       c.m AS reference_mean, c.p10 AS reference_low, c.p90 AS reference_high
FROM sliced s
LEFT JOIN clim c ON c.scope = s.scope AND c.param = s.param
                AND c.md = strftime(s.date, '%m-%d')""")
RECENT_CONTEXT_PREVIOUS_WINDOW = _with(_CONTEXT, """
SELECT s.scope, s.param, s.date, s.value, s.period, strftime(s.date, '%m-%d') AS month_day,
       l.lagged_mean AS reference_mean, CAST(NULL AS DOUBLE) AS reference_low,
       CAST(NULL AS DOUBLE) AS reference_high
FROM sliced s JOIN lagged l USING (scope, param, date)""")

_MONTHLY = _SERIES + r""",
mm AS (
  SELECT scope, param, CAST(date_trunc('month', date) AS DATE) AS month_start,
         avg(value) AS monthly_mean
  FROM series WHERE period = 'actual' GROUP BY ALL),
months AS (
  SELECT CAST(date_trunc('month', (SELECT as_of FROM as_of)) - to_months(i) AS DATE)
           AS month_start
  FROM range(15) t(i)),
grid AS (
  SELECT k.scope, k.param, m.month_start
  FROM (SELECT DISTINCT scope, param FROM series WHERE period = 'actual') k, months m),
mclim AS (
  SELECT g.scope, g.param, g.month_start, count(p.monthly_mean) AS n,
         avg(p.monthly_mean) AS cm, stddev_pop(p.monthly_mean) AS sd
  FROM grid g JOIN mm p
    ON p.scope = g.scope AND p.param = g.param
   AND month(p.month_start) = month(g.month_start) AND p.month_start < g.month_start
  GROUP BY ALL)"""

MONTHLY_CLIMATOLOGY = _with(_MONTHLY, """
SELECT scope, param, month_start, CAST(count(monthly_mean) OVER w AS INTEGER) AS prior_years,
       avg(monthly_mean) OVER w AS clim_mean,
       CASE WHEN count(monthly_mean) OVER w > 1
            THEN greatest(stddev_pop(monthly_mean) OVER w, 0.18) ELSE 0.18 END AS clim_std
FROM mm
WINDOW w AS (PARTITION BY scope, param, month(month_start) ORDER BY month_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")
MONTHLY_ISSUE_MATRIX = _with(_MONTHLY, """
SELECT g.scope, g.param, g.month_start, mm.monthly_mean - c.cm AS anomaly,
       (mm.monthly_mean - c.cm)
         / CASE WHEN coalesce(c.n, 0) > 1 THEN greatest(c.sd, 0.18) ELSE 0.18 END AS zscore,
       coalesce(printf('%+.2f', mm.monthly_mean - c.cm), '') AS display_value
FROM grid g LEFT JOIN mm USING (scope, param, month_start)
LEFT JOIN mclim c USING (scope, param, month_start)""")

_RAINFALL = _COUNTRY_DAILY + r""",
rain_param AS (
  SELECT param FROM crop_metrics
  WHERE regexp_extract(param, '^([^-]*)-([^-]*)_([^-_]*)-(.*)$', 2)
        IN ('tp', 'prcp', 'precip', 'rain')
  ORDER BY position LIMIT 1),
rain_rows AS (
  SELECT country_code AS geo, date, value FROM country_daily
  WHERE param = (SELECT param FROM rain_param)
  UNION ALL
  SELECT geo, date, value FROM geo_daily
  WHERE geo_level = 'region' AND param = (SELECT param FROM rain_param)),
totals AS (
  SELECT geo, CAST(date_trunc('month', date) AS DATE) AS month_start, sum(value) AS total_mm,
         CAST(count(DISTINCT date) AS INTEGER) AS obs_days,
         CAST(day(last_day(min(date))) AS INTEGER) AS days_in_month
  FROM rain_rows GROUP BY 1, 2
  HAVING count(DISTINCT date) = day(last_day(min(date)))),
scope_geos AS (
  SELECT 'all' AS scope, country_code AS geo FROM producer_countries
  UNION ALL SELECT country_code, geo FROM geo_regions),
listed AS (
  SELECT scope, month_start,
         CAST(row_number() OVER (PARTITION BY scope ORDER BY month_start DESC) AS INTEGER)
           AS month_rank
  FROM (SELECT DISTINCT s.scope, t.month_start FROM totals t JOIN scope_geos s USING (geo))
  QUALIFY month_rank <= 18)"""

COMPLETE_MONTH_TOTALS = _with(_RAINFALL, "SELECT * FROM totals")
LATEST_COMPLETE_MONTHS = _with(_RAINFALL, "SELECT * FROM listed")
RAINFALL_THRESHOLD_MATRIX = _with(_RAINFALL, """
SELECT s.scope, s.geo, l.month_start, t.total_mm, t.obs_days, t.days_in_month,
       CAST(CASE WHEN t.total_mm IS NULL THEN NULL WHEN t.total_mm < 100 THEN -1
                 WHEN t.total_mm > 400 THEN 1 ELSE 0 END AS INTEGER) AS bucket,
       coalesce(printf('%.0f', t.total_mm) || ' mm', 'No complete month') AS hover_value
FROM scope_geos s JOIN listed l USING (scope)
LEFT JOIN totals t ON t.geo = s.geo AND t.month_start = l.month_start""")

_SCOPED = _LAST_YEAR + r""",
scoped AS (
  SELECT 'all' AS scope, * FROM snapshot WHERE geo_level = 'country'
  UNION ALL
  SELECT p.country_code AS scope, s.* FROM snapshot s
  JOIN producer_countries p ON s.country_code = p.country_code
  UNION ALL
  SELECT r.geo AS scope, s.* FROM snapshot s JOIN geo_regions r ON s.geo = r.geo)"""

SCOPE_SNAPSHOT = _with(_SCOPED,
                       "SELECT scope, geo, param, geo_level, zscore, issue_flag FROM scoped")
SIGNAL_BALANCE = _with(_SCOPED, """
SELECT scope, count(*) FILTER (WHERE zscore >= 1.0) AS positive_count,
       count(*) FILTER (WHERE zscore <= -1.0) AS negative_count, count(*) AS row_count,
       count(DISTINCT geo) AS geo_count
FROM scoped GROUP BY scope""")
TOP_SIGNAL = _with(_SCOPED, """
SELECT scope, geo, param, abs_zscore, anomaly, issue_flag FROM scoped
QUALIFY row_number() OVER (PARTITION BY scope
                           ORDER BY abs_zscore DESC NULLS LAST, geo, param) = 1""")
PERCENT_OF_NORMAL = _with(_LAST_YEAR, """
SELECT geo, param, CASE WHEN abs(reference_mean) > 1e-9
                        THEN window_mean / reference_mean * 100 END AS pct_normal
FROM snapshot""")


_ISSUES = _SCOPED + r""",
unit_codes AS (
  SELECT DISTINCT param,
         regexp_extract(param, '^([^-]*)-([^-]*)_([^-_]*)-(.*)$', 4) AS unit
  FROM geo_daily),
units AS (
  SELECT param,
         CASE unit WHEN 'degree_c' THEN 'deg C' WHEN 'mm' THEN 'mm'
              ELSE array_to_string(list_transform(
                     regexp_extract_all(replace(replace(unit, '_', ' '), '-', ' '),
                                        '([A-Za-z]+|[^A-Za-z]+)'),
                     lambda w: upper(w[1]) || lower(w[2:])), '') END AS unit_label
  FROM unit_codes),
labels AS (SELECT DISTINCT geo, geo_label FROM geo_daily)"""

ISSUE_TABLE = _with(_ISSUES, """
SELECT s.scope,
       CAST(row_number() OVER (
         PARTITION BY s.scope
         ORDER BY CASE WHEN s.geo_level = 'country' THEN 0 ELSE 1 END,
                  s.abs_zscore DESC NULLS LAST, s.geo_weight DESC NULLS LAST, s.geo, s.param)
         AS INTEGER) AS rank,
       s.issue_flag AS signal, l.geo_label AS geo,
       CASE WHEN s.window_mean IS NULL THEN '--'
            ELSE printf('%.2f', s.window_mean) || ' ' || u.unit_label END AS window_value,
       CASE WHEN s.latest_value IS NULL THEN '--'
            ELSE printf('%.2f', s.latest_value) || ' ' || u.unit_label END AS latest_day,
       CASE WHEN s.reference_mean IS NULL THEN '--'
            ELSE printf('%.2f', s.reference_mean) || ' ' || u.unit_label END AS reference,
       CASE WHEN s.anomaly IS NULL THEN '--'
            ELSE printf('%+.2f', s.anomaly) || ' ' || u.unit_label END AS anomaly,
       CASE WHEN s.zscore IS NULL THEN '--' ELSE printf('%+.2f', s.zscore) END AS zscore,
       CASE WHEN s.geo_level = 'country' THEN '--'
            ELSE printf('%.2f', s.geo_weight) || '%' END AS weight
FROM scoped s JOIN labels l USING (geo) JOIN units u USING (param)""")


_MAPS = _SCOPED + r""",
map_param AS (SELECT param FROM crop_metrics WHERE default_map ORDER BY position LIMIT 1),
region_scopes AS (
  SELECT 'all' AS scope, * FROM snapshot WHERE geo_level = 'region'
  UNION ALL
  SELECT p.country_code, s.* FROM snapshot s
  JOIN producer_countries p ON s.country_code = p.country_code WHERE s.geo_level = 'region'
  UNION ALL
  SELECT r.geo, s.* FROM snapshot s
  JOIN geo_regions r ON s.country_code = r.country_code WHERE s.geo_level = 'region'),
features AS (
  SELECT r.geo FROM (SELECT unnest(features) AS f FROM region_boundaries) b
  JOIN geo_regions r ON r.boundary_name = b.f.properties.shapeName),
labels AS (SELECT DISTINCT geo, geo_label FROM geo_daily)"""

COUNTRY_MAP_TABLE = _with(_MAPS, """
SELECT g.iso_alpha3, s.geo, g.country_label, s.zscore, s.anomaly, s.window_mean,
       CASE WHEN abs(s.reference_mean) > 1e-9 THEN s.window_mean / s.reference_mean * 100 END
         AS pct_normal
FROM snapshot s
JOIN (SELECT DISTINCT geo, iso_alpha3, country_label FROM geo_daily) g USING (geo)
WHERE s.geo_level = 'country' AND s.param = (SELECT param FROM map_param)""")
REGION_MAP_TABLE = _with(_MAPS, """
SELECT r.scope, r.geo, l.geo_label, r.zscore, r.anomaly, r.window_mean,
       CASE WHEN abs(r.reference_mean) > 1e-9 THEN r.window_mean / r.reference_mean * 100 END
         AS pct_normal
FROM region_scopes r JOIN labels l USING (geo)
WHERE r.param = (SELECT param FROM map_param)
  AND r.scope IN (SELECT 'all' UNION ALL SELECT country_code FROM producer_countries)
  AND r.geo IN (SELECT geo FROM features)""")
REGION_RANKING = _with(_MAPS, """
SELECT r.scope,
       CAST(row_number() OVER (PARTITION BY r.scope
                               ORDER BY r.zscore ASC NULLS LAST,
                                        r.geo_weight DESC NULLS LAST, r.geo) AS INTEGER)
         AS rank,
       r.geo, l.geo_label, r.zscore AS display_value, r.geo_weight
FROM region_scopes r JOIN labels l USING (geo)
WHERE r.param = (SELECT param FROM map_param)
  AND r.scope IN (SELECT country_code FROM producer_countries)""")
REPORT_LABELS = _with(_COUNTRY_DAILY, """
SELECT 'all' AS scope, crop || ' countries' AS focus_label, crop || ' countries' AS series_label,
       'Whole countries' AS rainfall_label, crop || ' regions' AS map_label
FROM (SELECT crop_label AS crop FROM crop_metrics ORDER BY position LIMIT 1)
UNION ALL
SELECT p.country_code, p.country_label,
       CASE WHEN p.country_code IN (SELECT country_code FROM country_daily)
            THEN p.country_label ELSE upper(p.country_code) END,
       p.country_label, p.country_label
FROM producer_countries p
UNION ALL
SELECT r.geo, p.country_label || ' / ' || r.geo_label,
       CASE WHEN r.geo IN (SELECT geo FROM geo_daily) THEN r.geo_label ELSE r.geo END,
       p.country_label || ' regions', p.country_label
FROM geo_regions r LEFT JOIN producer_countries p USING (country_code)""")
CALENDAR_KEYS = _with(_GEO_DAILY, """
SELECT geo, param, date, strftime(date, '%m-%d') AS month_day, CAST(year(date) AS INTEGER) AS year,
       CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(day(last_day(date)) AS INTEGER) AS days_in_month,
       strftime(date, '%b') || chr(10) || strftime(date, '%Y') AS month_label
FROM geo_daily""")
SCOPE_SERIES = _with(_BELT, """
SELECT 'all' AS scope, 'all' AS scope_level, date, param, value, period, date_release FROM belt
UNION ALL
SELECT country_code, 'country', date, param, value, period, date_release FROM country_daily
UNION ALL
SELECT geo, 'region', date, param, value, period, date_release FROM geo_daily
WHERE geo_level = 'region'""")


# Job name -> reference SQL.
BY_JOB = {
    "feed_scan": FEED_SCAN,
    "feed_normalize": FEED_NORMALIZE,
    "latest_release": LATEST_RELEASE,
    "as_of_date": AS_OF_DATE,
    "geo_enrich": GEO_ENRICH,
    "country_rollup": COUNTRY_ROLLUP,
    "country_gap_fill": COUNTRY_GAP_FILL,
    "country_daily": COUNTRY_DAILY,
    "belt_rollup": BELT_ROLLUP,
    "snapshot_same_period_last_year": SNAPSHOT_SAME_PERIOD_LAST_YEAR,
    "snapshot_previous_window": SNAPSHOT_PREVIOUS_WINDOW,
    "snapshot_seasonal_normal": SNAPSHOT_SEASONAL_NORMAL,
    "rolling_distribution": ROLLING_DISTRIBUTION,
    "series_anchor": SERIES_ANCHOR,
    "trailing_window": TRAILING_WINDOW,
    "baseline_last_year": BASELINE_LAST_YEAR,
    "seasonal_distribution": SEASONAL_DISTRIBUTION,
    "geo_dimension": GEO_DIMENSION,
    "feed_rejects": FEED_REJECTS,
    "monthly_mean": MONTHLY_MEAN,
    "daily_climatology": DAILY_CLIMATOLOGY,
    "boundary_scan": BOUNDARY_SCAN,
    "last_year_daily": LAST_YEAR_DAILY,
    "lagged_rolling_mean": LAGGED_ROLLING_MEAN,
    "recent_context_same_period_last_year": RECENT_CONTEXT_SAME_PERIOD_LAST_YEAR,
    "recent_context_seasonal_normal": RECENT_CONTEXT_SEASONAL_NORMAL,
    "recent_context_previous_window": RECENT_CONTEXT_PREVIOUS_WINDOW,
    "monthly_climatology": MONTHLY_CLIMATOLOGY,
    "monthly_issue_matrix": MONTHLY_ISSUE_MATRIX,
    "complete_month_totals": COMPLETE_MONTH_TOTALS,
    "latest_complete_months": LATEST_COMPLETE_MONTHS,
    "rainfall_threshold_matrix": RAINFALL_THRESHOLD_MATRIX,
    "scope_snapshot": SCOPE_SNAPSHOT,
    "signal_balance": SIGNAL_BALANCE,
    "top_signal": TOP_SIGNAL,
    "percent_of_normal": PERCENT_OF_NORMAL,
    "issue_table": ISSUE_TABLE,
    "country_map_table": COUNTRY_MAP_TABLE,
    "region_map_table": REGION_MAP_TABLE,
    "region_ranking": REGION_RANKING,
    "report_labels": REPORT_LABELS,
    "calendar_keys": CALENDAR_KEYS,
    "scope_series": SCOPE_SERIES,
    "mappable_regions": MAPPABLE_REGIONS,
}
