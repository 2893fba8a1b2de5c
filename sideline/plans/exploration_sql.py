"""DuckDB reference queries for the exact results of :mod:`sideline.plans.exploration`."""

from sideline.plans.shared_sql import CLEANED, RAW_UNIT_TEXTS, CLEANED_WITH_DAYS, number

_GROUPING_COLUMNS = "club, league, season, player_position, injury, match_day, feed"

NUMERIC_SCREENING_COLUMNS = """
SELECT * EXCLUDE (taken_at, station, player_position, fasted, sore_areas) FROM screenings
"""

MEASURES = f"""(
    SELECT line, column_name, raw, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (
        SELECT row_number() OVER () AS line, COLUMNS(* EXCLUDE (screening_id, player_id))::DOUBLE
        FROM ({NUMERIC_SCREENING_COLUMNS})
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (line))))
)"""

MEASURE_SUMMARIES = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM {MEASURES} GROUP BY column_name
"""

HISTOGRAMS = f"""
SELECT column_name, bin::INTEGER AS bin, lo + bin * (hi - lo) / 10 AS bin_lo,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_hi,
       count(*) FILTER (lo = hi OR bin = least(floor((x - lo) * 10 / (hi - lo)), 9)) AS n
FROM (
    SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 10 END)) AS bin
    FROM (
        SELECT column_name, x, min(x) OVER whole AS lo, max(x) OVER whole AS hi
        FROM {MEASURES} WHERE x IS NOT NULL WINDOW whole AS (PARTITION BY column_name)
    )
)
GROUP BY column_name, bin, lo, hi
"""

DAYS_BOX_PLOTS = f"""
SELECT injury, count(*) AS n, q1, q2, q3,
       min(days) FILTER (days >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(days) FILTER (days <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (days < q1 - 1.5 * (q3 - q1)) AS n_below,
       count(*) FILTER (days > q3 + 1.5 * (q3 - q1)) AS n_above
FROM (
    SELECT injury, days, quantile_cont(days, 0.25) OVER whole AS q1,
           quantile_cont(days, 0.5) OVER whole AS q2, quantile_cont(days, 0.75) OVER whole AS q3
    FROM {CLEANED_WITH_DAYS} WINDOW whole AS (PARTITION BY injury)
)
GROUP BY injury, q1, q2, q3
"""

MOST_FREQUENT_LABELS = f"""
SELECT column_name, (row_number() OVER (whole ORDER BY n DESC, label))::INTEGER AS place, label, n,
       n / sum(n) OVER whole AS fraction, count(*) OVER whole AS n_distinct
FROM (
    SELECT column_name, label, count(*) AS n
    FROM injury_records UNPIVOT (label FOR column_name IN (player_name, {_GROUPING_COLUMNS})) GROUP BY ALL
)
WINDOW whole AS (PARTITION BY column_name) QUALIFY place <= 20
"""

PEARSON_MATRIX = f"""
WITH measures AS MATERIALIZED {MEASURES}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM measures a JOIN measures b USING (line) GROUP BY 1, 2
"""

SPEARMAN_PAIRS = f"""
WITH measures AS MATERIALIZED (
    SELECT * FROM (
        SELECT row_number() OVER () AS line, games_missed::DOUBLE AS games_missed, minutes_played,
               player_age, days, weight, height
        FROM {CLEANED}
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (line))))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.x, b.x AS y,
           coalesce(isfinite(a.x) AND isfinite(b.x), false) AS used
    FROM measures a JOIN measures b ON a.line = b.line AND a.name < b.name
)
SELECT column_a, column_b, count(*) FILTER (used) AS n,
       nullif(corr(rank_x, rank_y) FILTER (used), 'NaN') AS correlation
FROM (
    SELECT *, rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS rank_x,
           rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS rank_y
    FROM pairs WINDOW pair AS (PARTITION BY column_a, column_b, used)
)
GROUP BY 1, 2
"""

EXPLAINED_VARIANCE = f"""
SELECT column_name, count(*) AS n, count(DISTINCT [label]) AS n_groups,
       CASE WHEN min(days) < max(days) THEN var_pop(group_mean) / var_pop(days) END AS eta_squared
FROM (
    SELECT column_name, label, days, avg(days) OVER (PARTITION BY column_name, label) AS group_mean
    FROM {CLEANED_WITH_DAYS} UNPIVOT INCLUDE NULLS (label FOR column_name IN ({_GROUPING_COLUMNS}))
)
GROUP BY column_name
"""

PROFILE_BY_YEAR = f"""
SELECT batch_year, column_name, count(x) AS n, count(*) - count(x) AS null_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value, max(x) AS max_value
FROM (SELECT DISTINCT year(reported_at)::INTEGER AS batch_year FROM injury_records)
JOIN (SELECT *, {number("raw_text")} AS x FROM {RAW_UNIT_TEXTS}) ON year(reported_at) <= batch_year
GROUP BY ALL
"""

SCATTER_SAMPLE = f"""
SELECT *, greatest(count(*) OVER whole / 100, 1) AS stands_for
FROM (SELECT DISTINCT record_id, player_position, player_age, days
      FROM {CLEANED_WITH_DAYS} WHERE player_age IS NOT NULL)
WINDOW whole AS (PARTITION BY player_position)
QUALIFY row_number() OVER (whole ORDER BY md5('chart:' || record_id), record_id) <= 100
"""

LABEL_ASSOCIATIONS = f"""
WITH labels AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS line, {_GROUPING_COLUMNS} FROM injury_records)
    UNPIVOT (label FOR name IN ({_GROUPING_COLUMNS}))
), cells AS (
    SELECT a.name AS column_a, b.name AS column_b, a.label AS x, b.label AS y, count(*) AS seen
    FROM labels a JOIN labels b USING (line) WHERE a.name < b.name GROUP BY ALL
), grid AS (
    SELECT *, sum(seen) OVER (PARTITION BY column_a, column_b) AS total, n_x * n_y / total AS due
    FROM (SELECT column_a, column_b, x, sum(seen) AS n_x FROM cells GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, y, sum(seen) AS n_y FROM cells GROUP BY ALL)
    NATURAL LEFT JOIN cells
)
SELECT column_a, column_b, sum(seen)::BIGINT AS n, count(DISTINCT x) AS labels_a,
       count(DISTINCT y) AS labels_b,
       if(least(labels_a, labels_b) > 1, sum((coalesce(seen, 0) - due) ^ 2 / due), NULL)
           AS chi_squared,
       sqrt(chi_squared / n / (least(labels_a, labels_b) - 1)) AS cramers_v
FROM grid GROUP BY column_a, column_b
"""
