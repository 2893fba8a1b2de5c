"""DuckDB reference queries for the results of :mod:`sideline.plans.quality`."""

from sideline.plans.exploration_sql import MEASURES, PEARSON_MATRIX
from sideline.plans.shared_sql import CLEANED, RAW_UNIT_TEXTS, cells


def _null_counts_sql(table: str) -> str:
    return f"""
    SELECT column_name, count(*) FILTER (missing) AS null_count,
           avg(missing::INTEGER) AS null_fraction, count(*) AS row_count,
           (count(*) OVER ())::INTEGER AS column_count
    FROM {cells(table)} GROUP BY column_name
    """


def _duplicate_counts_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS column_count,
           count(DISTINCT whole) AS distinct_rows, row_count - distinct_rows AS duplicate_rows
    FROM (
        SELECT list(CASE WHEN NOT missing THEN text END ORDER BY column_name) AS whole
        FROM {cells(table)} GROUP BY row_key
    )
    """


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name,
           CASE WHEN is_number THEN 'numeric' WHEN stored = 'VARCHAR' THEN 'text' ELSE 'other' END
               AS kind,
           count(*) AS row_count, count(*) FILTER (missing) AS null_count,
           count(DISTINCT CASE WHEN x = 0 THEN '0' WHEN NOT missing THEN text END)
               AS distinct_count,
           min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
    FROM (
        SELECT column_name, kind AS stored, text, missing,
               regexp_full_match(kind, '.*INT|INTEGER|FLOAT|DOUBLE|DECIMAL.*[)]') AS is_number,
               CASE WHEN is_number AND isfinite(TRY_CAST(text AS DOUBLE))
                    THEN TRY_CAST(text AS DOUBLE) END AS x
        FROM {cells(table)}
    )
    GROUP BY column_name, is_number, stored
    """


REPORTS_SHAPE = """
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE injury_records))::INTEGER AS column_count
FROM injury_records
"""

SCREENING_NULL_COUNTS = _null_counts_sql("screenings")

DUPLICATE_ROW_COUNTS = " UNION ALL ".join(
    map(
        _duplicate_counts_sql,
        ("injury_records", "screenings", "score_requests", "open_cases"),
    )
)

QUALITY_REPORT = f"""
SELECT column_name, before.null_count AS raw_null_count, after.* EXCLUDE (column_name),
       after.row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM {CLEANED})) AS duplicate_rows
FROM ({_null_counts_sql("injury_records")}) before JOIN ({_null_counts_sql(CLEANED)}) after
USING (column_name)
"""

DUPLICATE_INJURIES = f"""
SELECT player_id, injured_on, lower(trim(injury, ' ')) AS injury, days,
       count(DISTINCT record_id) AS n_records, count(*) AS n_rows, count(DISTINCT feed) AS n_feeds,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM {CLEANED} WHERE player_id IS NOT NULL AND injured_on IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING n_records > 1
"""

MONTHLY_FEED_QUALITY = f"""
SELECT *, (n_null + n_unreadable) / n AS missing_fraction,
       sum(n_null + n_unreadable) OVER whole / sum(n) OVER whole AS feed_fraction
FROM (
    SELECT feed, date_trunc('month', reported_at)::DATE AS month_start, column_name, count(*) AS n,
           count(*) - count(raw_text) AS n_null,
           count(*) FILTER (NOT regexp_matches(raw_text, '[0-9]')) AS n_unreadable
    FROM {RAW_UNIT_TEXTS} GROUP BY ALL
)
WINDOW whole AS (PARTITION BY feed, column_name)
"""

MISSING_FLAGS = (
    f"SELECT record_id, COLUMNS(* EXCLUDE (record_id)) IS NULL FROM {CLEANED}"
)

MISSING_BY_ID_RANGE = f"""
SELECT least(coalesce((row_key::HUGEINT - lo) * 50 // nullif(hi::HUGEINT - lo, 0), 0), 49)::INTEGER
           AS bucket,
       column_name, count(*) AS n, avg(missing::INTEGER) AS null_fraction
FROM (SELECT *, min(row_key) OVER () AS lo, max(row_key) OVER () AS hi
      FROM {cells("screenings", keep="screening_id")})
WHERE column_name <> 'screening_id' GROUP BY ALL
"""

MISSING_PATTERNS = f"""
SELECT pattern, n_missing_columns, count(*) AS n, count(*) / sum(count(*)) OVER () AS row_fraction
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (missing), '')
               AS pattern,
           (count(*) FILTER (missing))::INTEGER AS n_missing_columns
    FROM {cells("screenings")} GROUP BY row_key
)
GROUP BY pattern, n_missing_columns
"""

MISSING_CORRELATIONS = f"""
WITH flags AS MATERIALIZED (SELECT row_key, column_name, missing FROM {cells("screenings")})
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(*) FILTER (a.missing) AS missing_a, count(*) FILTER (b.missing) AS missing_b,
       count(*) FILTER (a.missing AND b.missing) AS missing_both,
       corr(a.missing::INTEGER, b.missing::INTEGER) AS correlation
FROM flags a JOIN flags b ON a.row_key = b.row_key AND a.column_name < b.column_name
GROUP BY 1, 2
HAVING missing_a NOT IN (0, count(*)) AND missing_b NOT IN (0, count(*))
"""

SCREENING_ALERTS = f"""
WITH facts AS (
    SELECT column_name, avg(missing::INTEGER) AS share, count(*) FILTER (NOT missing) AS present,
           count(DISTINCT text) FILTER (NOT missing) AS different
    FROM {cells("screenings")} GROUP BY column_name
), shapes AS (
    SELECT column_name, count(*) FILTER (isinf(raw)) AS infinite,
           CASE WHEN min(x) < max(x) THEN avg(gap ^ 3) / avg(gap ^ 2) ^ 1.5 END AS skew
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS gap FROM {MEASURES})
    GROUP BY column_name
)
SELECT 'all_missing' AS alert, column_name, '' AS other_column, share AS figure
FROM facts WHERE present = 0
UNION ALL
SELECT 'often_missing', column_name, '', share FROM facts WHERE present > 0 AND share >= 0.2
UNION ALL SELECT 'constant', column_name, '', present FROM facts WHERE different = 1
UNION ALL SELECT 'infinite', column_name, '', infinite FROM shapes WHERE infinite > 0
UNION ALL SELECT 'skewed', column_name, '', skew FROM shapes WHERE abs(skew) > 2
UNION ALL
SELECT 'correlated', column_a, column_b, correlation FROM ({PEARSON_MATRIX})
WHERE column_a < column_b AND abs(correlation) >= 0.9
"""

COLUMN_PROFILES = " UNION ALL ".join(
    map(_profile_sql, ("lineitem", "orders", "events"))
)
