"""DuckDB reference queries for the results of :mod:`sideline.plans.files`."""

from sideline.plans.shared_sql import CLEANED, MISSING_TOKENS, UNIT_NUMBERS

_PARSED_FILES_CTE = r"""
WITH cut AS (
    SELECT file_id, dataset, body, coalesce([
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
        ]
        FOR line IN regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
    ], []) AS lines
    FROM dataset_files
), files AS (
    SELECT *, len(list_distinct(header)) < len(header) AS clashes
    FROM (
        SELECT *, [
            lower(replace(trim(regexp_replace(field, '\s+', ' ', 'g')), ' ', '_'))
            FOR field IN lines[1]
        ] AS header
        FROM cut
    )
), records AS (
    SELECT * FROM (SELECT file_id, dataset, header, unnest(lines[2:]) AS fields
                   FROM files WHERE NOT clashes)
    WHERE len(fields) = len(header)
)"""


def _null_if_missing_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


def _field_sql(column: str) -> str:
    return _null_if_missing_sql(f"fields[list_position(header, '{column}')]")


def _text_columns_sql(*columns: str) -> str:
    return ", ".join(f"{_field_sql(column)} AS {column}" for column in columns)


def _integer_column_sql(column: str, sql_type: str) -> str:
    return f"TRY_CAST(regexp_extract({_field_sql(column)}, '^[-+]?[0-9]+$') AS {sql_type}) AS {column}"


RAW_CSV_RECORDS = f"""{_PARSED_FILES_CTE}
SELECT file_id, {_integer_column_sql("record_id", "BIGINT")},
       {_text_columns_sql("season", "club", "player_age", "player_position", "injury", "days")},
       {_integer_column_sql("games_missed", "INTEGER")}, {_text_columns_sql("weight", "height")},
       TRY_CAST({_field_sql("played_(min.)")} AS DOUBLE) AS played_min, {_text_columns_sql("notes")}
FROM records WHERE dataset = 'injuries'
"""

CLEAN_DELIVERED_RECORDS = f"""
SELECT file_id, record_id, player_age, player_position, injury, days, weight, height, match_day
FROM (
    SELECT * REPLACE ({UNIT_NUMBERS}) FROM ({_PARSED_FILES_CTE}
        SELECT file_id, {_integer_column_sql("record_id", "BIGINT")},
               {_text_columns_sql("player_age", "player_position", "injury", "days")},
               {_text_columns_sql("weight", "height", "match_day")}
        FROM records WHERE dataset = 'injuries'
    )
)
"""

INFERRED_COLUMN_TYPES = f"""{_PARSED_FILES_CTE}, figures AS (
    SELECT dataset, column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
           bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) AS integers,
           bool_and(regexp_full_match(value, '-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?')) AS reals
    FROM (
        SELECT dataset, column_name, {_null_if_missing_sql("field")} AS value
        FROM (SELECT dataset, unnest(header) AS column_name, unnest(fields) AS field FROM records)
    )
    GROUP BY ALL
)
SELECT dataset, column_name,
       CASE WHEN integers THEN 'bigint' WHEN NOT reals THEN 'string' ELSE 'double' END
           AS inferred_type,
       n_files, coalesce(n_values, 0) AS n_values, coalesce(n_missing, 0) AS n_missing
FROM (
    SELECT dataset, column_name, count(*) AS n_files
    FROM (SELECT dataset, unnest(header) AS column_name FROM files WHERE NOT clashes) GROUP BY ALL
) LEFT JOIN figures USING (dataset, column_name)
"""

FILE_VALIDATION_RESULTS = f"""{_PARSED_FILES_CTE}
SELECT file_id,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN clashes THEN 'header_clash'
            WHEN dataset = 'injuries' AND NOT list_has_all(header, ['days', 'player_age'])
                THEN 'missing_column'
            WHEN n_records = 0 THEN 'no_records' ELSE 'ok' END AS status,
       coalesce(len(header), 0)::INTEGER AS n_columns, n_records,
       len(lines[2:]) - n_records AS n_malformed,
       CASE WHEN body <> '' THEN nullif(min(file_id) OVER (PARTITION BY body), file_id) END
           AS copy_of
FROM (SELECT *, len([1 FOR line IN lines[2:] IF len(line) = len(header)]) AS n_records FROM files)
"""

STANDARD_HEADER_NAMES = f"""{_PARSED_FILES_CTE}
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS clash
FROM (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS ordinal,
           unnest(lines[1]) AS raw_name, unnest(header) AS column_name
    FROM files
)
"""

EXPLORATION_METRICS = f"""
WITH loaded AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line FROM ({CLEAN_DELIVERED_RECORDS})
), gaps AS (
    SELECT * FROM (SELECT file_id, COLUMNS(* EXCLUDE (file_id, line)) IS NULL FROM loaded)
    UNPIVOT (gap FOR item IN (COLUMNS(* EXCLUDE (file_id))))
), numbers AS (
    SELECT line, item, x,
           min(x) OVER (PARTITION BY item) AS lo, max(x) OVER (PARTITION BY item) AS hi
    FROM loaded UNPIVOT INCLUDE NULLS (x FOR item IN (player_age, days, weight, height))
)
SELECT 'shape' AS section, 'rows' AS item, '' AS detail, count(*)::DOUBLE AS figure FROM loaded
UNION ALL SELECT 'shape', 'columns', '', 8
UNION ALL
SELECT 'shape', 'duplicates', '', (SELECT count(*) FROM loaded) - count(*)
FROM (SELECT DISTINCT * EXCLUDE (file_id, line) FROM loaded)
UNION ALL SELECT 'nulls', item, '', count_if(gap) FROM gaps GROUP BY item
UNION ALL
SELECT 'missing', item, file_id::VARCHAR, avg(gap::INTEGER) FROM gaps GROUP BY item, file_id
UNION ALL
SELECT 'distributions', item, bin::VARCHAR,
       count_if(bin = CASE WHEN lo = hi THEN 0 ELSE least(floor((x - lo) * 10 / (hi - lo)), 9) END)
FROM (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 10 END)) AS bin
      FROM numbers WHERE x IS NOT NULL)
GROUP BY item, bin
UNION ALL
SELECT 'correlation', a.item, b.item, nullif(corr(a.x, b.x), 'NaN')
FROM numbers a JOIN numbers b USING (line) GROUP BY a.item, b.item
"""

EXPORTED_RECORDS = f"""
SELECT record_id, {_null_if_missing_sql("club")} AS club, injured_on, player_age,
       {_null_if_missing_sql("injury")} AS injury, days, {_null_if_missing_sql("notes")} AS notes
FROM {CLEANED}
"""
