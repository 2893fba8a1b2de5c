"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

BAND_LABELS = "['Low', 'Medium', 'High', 'Critical']"
MISSING_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null')"


def number(expr: str) -> str:
    """Return SQL that extracts the first number from a string expression."""
    return f"TRY_CAST(regexp_extract({expr}, '-?[0-9]*[.]?[0-9]+') AS DOUBLE)"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in a floating-point expression."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def band_index(days: str) -> str:
    """Return SQL that maps a number of days to its zero-based risk band index."""
    return f"CASE WHEN {days} < 8 THEN 0 WHEN {days} < 29 THEN 1 WHEN {days} < 85 THEN 2 ELSE 3 END"


def band(days: str) -> str:
    """Return SQL that maps a number of days to its risk band label."""
    return f"{BAND_LABELS}[1 + {band_index(days)}]"


def cells(table: str, keep: str = "row_number() OVER ()") -> str:
    """Return a subquery that unpivots a table to ``row_key, column_name, kind, text, missing``."""
    return f"""(
        SELECT row_key, column_name, cell.kind, cell.text,
               cell.text IS NULL
               OR (cell.kind IN ('FLOAT', 'DOUBLE') AND cell.text LIKE '%nan') AS missing
        FROM (
            SELECT {keep} AS row_key,
                   {{'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}}
            FROM {table}
        ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
    )"""


def with_predictions(relation: str) -> str:
    """Return a subquery adding the stored model's predicted days, category and probabilities ``p``.

    ``relation`` must have a numeric ``player_age`` column.
    """

    def score_sql(weight_col: str) -> str:
        def weight_sql(term: str) -> str:
            return f"(SELECT coalesce(sum({weight_col}), 0) FROM model_weights WHERE term = '{term}')"

        return f"""{weight_sql("intercept")} + coalesce(i.{weight_col}, 0) + coalesce(p.{weight_col}, 0)
            + coalesce(r.player_age * {weight_sql("player_age")}, {weight_sql("age_missing")})"""

    band_scores = ", ".join(
        map(score_sql, ("w_low", "w_medium", "w_high", "w_critical"))
    )
    return f"""(
        SELECT *, {BAND_LABELS}[list_position(s, list_max(s))] AS risk_category,
               [x / list_sum(e) FOR x IN e] AS p
        FROM (
            SELECT *, [exp(x - list_max(s)) FOR x IN s] AS e
            FROM (
                SELECT r.*, {score_sql("w_days")} AS predicted_days, [{band_scores}] AS s
                FROM {relation} r
                LEFT JOIN model_weights i ON i.term = 'injury=' || r.injury
                LEFT JOIN model_weights p ON p.term = 'player_position=' || r.player_position
            )
        )
    )"""


def with_risk_index(relation: str) -> str:
    """Return a subquery adding ``composite_risk_index``. Requires a numeric ``player_age``."""
    return f"""(
        SELECT r.*, r.player_age / 10 * coalesce(i.factor, 1) * coalesce(p.factor, 1)
                    AS composite_risk_index
        FROM {relation} r
        LEFT JOIN risk_factors i ON i.term = 'injury=' || r.injury
        LEFT JOIN risk_factors p ON p.term = 'player_position=' || r.player_position
    )"""


UNIT_NUMBERS = ", ".join(
    f"{number(name)} AS {name}" for name in ("player_age", "days", "weight", "height")
)

CLEANED = f"""(
    SELECT * REPLACE ({UNIT_NUMBERS},
        {nan_to_null("minutes_played")} AS minutes_played, {nan_to_null("scan_grade")} AS scan_grade)
    FROM injury_records
)"""

CLEANED_WITH_DAYS = f"(SELECT * FROM {CLEANED} WHERE days IS NOT NULL)"

RAW_UNIT_TEXTS = """(
    SELECT record_id, feed, reported_at, column_name, raw_text
    FROM injury_records
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (player_age, days, weight, height))
)"""

SPLIT_EXPR = """CASE WHEN ('0x' || left(md5('42:' || record_id), 8))::BIGINT % 100 >= 80
    THEN 'holdout' ELSE 'train' END"""
