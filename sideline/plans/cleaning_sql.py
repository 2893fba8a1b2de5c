"""DuckDB reference queries for :mod:`sideline.plans.cleaning`."""

from sideline.functions.units import (
    IN_CENTIMETRES,
    IN_DAYS,
    IN_KILOGRAMS,
    SMALLER_UNITS,
)
from sideline.plans.shared_sql import (
    CLEANED,
    RAW_UNIT_TEXTS,
    cells,
    nan_to_null,
    number,
)


def _unit_evidence_sql(table_name: str, unit_pattern: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, column_name, count(text) AS non_null_count,
           count(*) FILTER (regexp_matches(text, '(?i)[0-9] *({unit_pattern})')) AS unit_count,
           count(*) FILTER (regexp_full_match(text, ' *-?[0-9]*[.]?[0-9]+ *')) AS bare_count,
           unit_count > 0 AND 2 * (unit_count + bare_count) >= non_null_count AS selected
    FROM {cells(table_name)} WHERE kind = 'VARCHAR' GROUP BY column_name
    """


def _localized_number_sql(text_expr: str) -> str:
    return number(
        f"""CASE WHEN decimal_mark = ',' THEN replace(replace({text_expr}, '.', ''), ',', '.')
            ELSE replace({text_expr}, ',', '') END"""
    )


def _quantity_sql(text_expr: str, unit_factors: dict[str, float]) -> str:
    def extract_group(index: int) -> str:
        digits = "[0-9]+(?:[.,][0-9]+)*"
        unit = r"""[\s\xA0]*(\pL+|[''"]|)"""
        pattern = (
            rf"(-?[.]?{digits})(?: *- *{digits})?{unit}(?:[\s,]*({digits}){unit})?"
        )
        return f"lower(regexp_extract({text_expr}, '{pattern}', {index}))"

    def parse_number(digits_expr: str) -> str:
        return f"""TRY_CAST(if(regexp_matches({digits_expr}, ',[0-9][0-9]?$|[.].*,'),
            translate({digits_expr}, ',.', '.'), replace({digits_expr}, ',', '')) AS DOUBLE)"""

    def lookup_factor(unit_expr: str, factors: dict[str, float]) -> str:
        when_clauses = " ".join(
            f"WHEN $${unit}$$ THEN {factor}::DOUBLE" for unit, factor in factors.items()
        )
        return f"CASE {unit_expr} {when_clauses} WHEN NULL THEN 0 END"

    factors_with_plurals = {
        **unit_factors,
        **{f"{unit}s": factor for unit, factor in unit_factors.items()},
    }
    subunit_factors = {
        unit: unit_factors[subunit]
        for unit, subunit in SMALLER_UNITS.items()
        if subunit in unit_factors
    }
    return f"""{parse_number(extract_group(1))} * {lookup_factor(extract_group(2), {"": 1.0, **factors_with_plurals})} + if({extract_group(3)} = '', 0,
        {parse_number(extract_group(3))}
        * if({extract_group(4)} = '', {lookup_factor(extract_group(2), subunit_factors)}, {lookup_factor(extract_group(4), factors_with_plurals)}))"""


UNIT_COLUMN_EVIDENCE = f"""
{_unit_evidence_sql("injury_records", "day|year|kg|cm")} UNION ALL {_unit_evidence_sql("dose_log", "mg|kg")}
"""

DOSE_NUMBERS = f"""
SELECT dose_id, {number("amount")} AS amount, {number("body_mass")} AS body_mass,
       {number("course")} AS course, {nan_to_null("lab_value")} AS lab_value
FROM dose_log
"""

LOCALIZED_DOSE_NUMBERS = f"""
SELECT dose_id, {_localized_number_sql("d.amount")} AS amount, {_localized_number_sql("d.body_mass")} AS body_mass,
       ({_localized_number_sql("d.amount")} IS DISTINCT FROM {number("d.amount")})
       OR ({_localized_number_sql("d.body_mass")} IS DISTINCT FROM {number("d.body_mass")}) AS misread
FROM dose_log d
"""

COERCED_MEASURES = f"""
SELECT record_id, player_age, days, weight, height, minutes_played, scan_grade FROM {CLEANED}
"""

UNPARSEABLE_VALUES = f"""
SELECT column_name, raw_text, count(*) AS n,
       count(*) / (SELECT count(*) FROM injury_records) AS row_fraction,
       min(record_id) AS first_record_id
FROM {RAW_UNIT_TEXTS} WHERE NOT regexp_matches(raw_text, '[0-9]')
GROUP BY column_name, raw_text
"""

UNIT_MIX = rf"""
SELECT column_name, unit, unit = '' OR starts_with(unit, usual) AS expected, count(*) AS n,
       min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
FROM (
    SELECT column_name, {number("raw_text")} AS x,
           lower(regexp_extract(raw_text, '[0-9]\PL*(\pL*)', 1)) AS unit
    FROM {RAW_UNIT_TEXTS}
) JOIN (VALUES ('player_age', 'year'), ('days', 'day'), ('weight', 'kg'), ('height', 'cm'))
    units(column_name, usual) USING (column_name)
WHERE x IS NOT NULL GROUP BY ALL
"""

CONVERTED_QUANTITIES = f"""
SELECT record_id, {_quantity_sql("days", IN_DAYS)} AS days,
       {_quantity_sql("weight", IN_KILOGRAMS)} AS weight_kg,
       {_quantity_sql("height", IN_CENTIMETRES)} AS height_cm
FROM injury_records
"""

VARIANT_SPELLINGS = r"""
SELECT column_name, label, n, first(label) OVER same AS usual_label, first(n) OVER same AS n_usual
FROM (
    SELECT column_name, label, count(*) AS n
    FROM injury_records UNPIVOT (label FOR column_name IN (player_position, injury)) GROUP BY ALL
)
WINDOW same AS (
    PARTITION BY column_name, lower(trim(
        regexp_replace(regexp_replace(label, '[\s\xA0]+', ' ', 'g'), '\([^()]*\) ?$', '')
    ))
    ORDER BY n DESC, label
)
QUALIFY label <> usual_label
"""

CLEAN_RECORDS = f"SELECT * FROM {CLEANED}"

CLEAN_OPEN_CASES = f"""
SELECT case_id, player_age::DOUBLE AS player_age, player_position, injury,
       {number("weight")} AS weight, NULL::DOUBLE AS height,
       {nan_to_null("minutes_played")} AS minutes_played, notes
FROM open_cases
"""

RANGE_VIOLATIONS = f"""
SELECT DISTINCT record_id, column_name,
       CASE WHEN parsed < low THEN 'too_low' WHEN parsed > high THEN 'too_high'
            WHEN parsed IS NULL AND needed THEN 'missing' END AS problem,
       raw_text, parsed
FROM (SELECT *, {number("raw_text")} AS parsed FROM {RAW_UNIT_TEXTS})
JOIN (VALUES ('days', 0, 1000, true), ('player_age', 14, 50, true),
             ('weight', 40, 130, false), ('height', 140, 220, false))
    ranges(column_name, low, high, needed) USING (column_name)
WHERE problem IS NOT NULL
"""

REVISED_RECORDS = f"""
SELECT record_id, {number("player_age")} AS player_age, player_position, injury,
       {number("days")} AS days, revision_id
FROM (
    SELECT * FROM injury_revisions
    QUALIFY 1 = row_number()
        OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC)
)
WHERE NOT withdrawn
UNION ALL
SELECT DISTINCT record_id, player_age, player_position, injury, days, NULL::BIGINT
FROM {CLEANED} ANTI JOIN injury_revisions USING (record_id)
"""
