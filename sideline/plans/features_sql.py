"""DuckDB reference queries for the exact results of :mod:`sideline.plans.features`."""

from sideline.plans.shared_sql import (
    CLEANED,
    SPLIT_EXPR,
    CLEANED_WITH_DAYS,
    band,
    band_index,
    with_risk_index,
)


def _standardized(column: str) -> str:
    mean = f"(SELECT avg({column}) FROM training)"
    stddev = f"(SELECT stddev_samp(coalesce({column}, {mean})) FROM training)"
    return f"coalesce(({column} - {mean}) / nullif({stddev}, 0), 0)"


def _slot(column: str) -> str:
    categories = f"(SELECT list(DISTINCT {column} ORDER BY {column}) FROM training WHERE {column} NOTNULL)"
    return f"(list_position({categories}, {column}) - 1)::INTEGER"


RISK_INDEXES = f"""
SELECT record_id, player_age, player_position, injury, days, composite_risk_index
FROM {with_risk_index(CLEANED)}
"""

PLAYER_HISTORIES = f"""
WITH reports AS (SELECT DISTINCT record_id, player_id, injury, days, reported_at FROM {CLEANED})
SELECT r.record_id, r.player_id, count(h.record_id) AS n_prior,
       count(*) FILTER (h.reported_at >= r.reported_at - INTERVAL 365 DAY) AS n_prior_year,
       count(*) FILTER (h.injury = r.injury) AS n_same_injury,
       coalesce(sum(h.days), 0) AS prior_days,
       (r.reported_at::DATE - max(h.reported_at)::DATE)::INTEGER AS days_since_last
FROM reports r LEFT JOIN reports h ON h.player_id = r.player_id AND h.reported_at < r.reported_at
GROUP BY r.record_id, r.player_id, r.reported_at
"""

SPLIT_ASSIGNMENTS = f"""
SELECT DISTINCT record_id, {SPLIT_EXPR} AS side, days, {band_index("days")} AS risk_class,
       {band("days")} AS risk_category
FROM {CLEANED_WITH_DAYS}
"""

PREPROCESSED_INPUTS = f"""
WITH examples AS MATERIALIZED (
    SELECT DISTINCT record_id, {SPLIT_EXPR} AS side, player_age, weight, height, player_position, injury
    FROM {CLEANED_WITH_DAYS}
), training AS (SELECT * FROM examples WHERE side = 'train')
SELECT record_id, side, {_standardized("player_age")} AS age_z,
       {_standardized("weight")} AS weight_z, {_standardized("height")} AS height_z,
       {_slot("player_position")} AS position_slot, {_slot("injury")} AS injury_slot
FROM examples
"""

LABEL_DRIFT = f"""
WITH counts AS (
    SELECT feature, label, count(*) FILTER (NOT is_open) AS n_train,
           count(*) FILTER (is_open) AS n_open
    FROM (
        SELECT * REPLACE ((floor(player_age / 5) * 5)::BIGINT::VARCHAR AS player_age) FROM (
            SELECT false AS is_open, player_age, player_position, injury FROM {CLEANED_WITH_DAYS}
            UNION ALL SELECT true, player_age, player_position, injury FROM open_cases
        )
    ) UNPIVOT INCLUDE NULLS (label FOR feature IN (player_age, player_position, injury))
    GROUP BY feature, label
), shares AS (
    SELECT *, (n_train + 0.5) / (sum(n_train) OVER whole + 0.5 * count(*) OVER whole) AS before,
           (n_open + 0.5) / (sum(n_open) OVER whole + 0.5 * count(*) OVER whole) AS after
    FROM counts WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, label, n_train, n_open, n_train = 0 AS unseen,
       (after - before) * ln(after / before) AS psi_term,
       sum((after - before) * ln(after / before)) OVER (PARTITION BY feature) AS feature_psi
FROM shares
"""


def _target_encoding_sql(column: str) -> str:
    return f"""(
        SELECT (coalesce(sum(other.days), 0) + 10 * mean) / (count(*) + 10) FROM folded other
        WHERE other.side = 'train' AND other.fold <> own.fold
            AND other.{column} IS NOT DISTINCT FROM own.{column}
    )"""


TARGET_ENCODINGS = f"""
WITH folded AS (
    SELECT DISTINCT record_id, player_id, club, injury, days, {SPLIT_EXPR} AS side,
           if(side = 'train', ('0x' || left(md5('42:' || record_id), 8))::BIGINT % 5, 5) AS fold
    FROM {CLEANED_WITH_DAYS}
), means AS (
    SELECT basis AS fold, avg(days) AS mean FROM range(6) bases(basis), folded
    WHERE side = 'train' AND folded.fold <> basis GROUP BY basis
)
SELECT record_id, side, {_target_encoding_sql("player_id")} AS player_code, {_target_encoding_sql("club")} AS club_code,
       {_target_encoding_sql("injury")} AS injury_code
FROM folded own LEFT JOIN means USING (fold)
"""
