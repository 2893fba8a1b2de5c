"""DuckDB SQL equivalents of the queries in :mod:`sideline.plans.stored_model`."""

from sideline.plans.shared_sql import (
    BAND_LABELS,
    CLEANED_WITH_DAYS,
    band,
    with_risk_index,
    number,
    with_predictions,
)


def _json_field_sql(name: str, json_types: str) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') IN ({json_types}) THEN body ->> '$.{name}' END"


_TEXT = "'VARCHAR'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

_VALID_REQUESTS = f"""(
    SELECT request_id, requested_at,
           coalesce(({_json_field_sql("player_age", _NUMBER)})::DOUBLE,
                    {number(_json_field_sql("player_age", _TEXT))}) AS player_age,
           {_json_field_sql("player_position", _TEXT)} AS player_position,
           {_json_field_sql("injury", _TEXT)} AS injury
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
          FROM score_requests)
    WHERE json_type(body) = 'OBJECT'
)"""

_BAND_PROBABILITIES = f"""(
    SELECT {band("days")} AS actual, unnest({BAND_LABELS}) AS label, unnest(p) AS probability
    FROM {with_predictions(CLEANED_WITH_DAYS)}
)"""

REQUEST_RESULTS = f"""
SELECT request_id, requested_at, predicted_days, risk_category, p[1] AS p_low, p[2] AS p_medium,
       p[3] AS p_high, p[4] AS p_critical, composite_risk_index
FROM {with_risk_index(with_predictions(_VALID_REQUESTS))}
"""

REQUEST_RESPONSES = f"""
SELECT request_id, results.requested_at IS NOT NULL AS accepted,
       results.* EXCLUDE (request_id, requested_at)
FROM (SELECT DISTINCT request_id FROM score_requests)
LEFT JOIN ({REQUEST_RESULTS}) results USING (request_id)
"""

WATCH_LIST = f"""
SELECT club, (row_number() OVER (whole ORDER BY predicted_days DESC, case_id))::INTEGER AS place,
       case_id, player_id, predicted_days, risk_category, p[4] AS p_critical,
       count(*) OVER whole AS n_open
FROM {with_predictions("open_cases")} WINDOW whole AS (PARTITION BY club) QUALIFY place <= 5
"""

ERRORS_BY_SECTION = f"""
SELECT section, label, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss ^ 2)) AS rmse,
       CASE WHEN min(days) < max(days) THEN 1 - avg(miss ^ 2) / var_pop(days) END AS r2
FROM (SELECT *, predicted_days - days AS miss, NULL::VARCHAR AS total FROM {with_predictions(CLEANED_WITH_DAYS)})
UNPIVOT INCLUDE NULLS (label FOR section IN (total, player_position, injury, season))
GROUP BY section, label
"""

CONFUSION_MATRIX = f"""
SELECT *, n / nullif(sum(n) OVER (PARTITION BY actual_category), 0) AS of_actual,
       n / nullif(sum(n) OVER (PARTITION BY predicted_category), 0) AS of_predicted
FROM (
    SELECT actual_category, predicted_category, count(days) AS n
    FROM (SELECT *, unnest({BAND_LABELS}) AS predicted_category
          FROM (SELECT unnest({BAND_LABELS}) AS actual_category))
    LEFT JOIN {with_predictions(CLEANED_WITH_DAYS)}
        ON {band("days")} = actual_category AND risk_category = predicted_category
    GROUP BY 1, 2
)
"""

CALIBRATION_BINS = f"""
SELECT label AS risk_category, least(floor(10 * probability), 9)::INTEGER AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg((actual = label)::INTEGER) AS observed_fraction
FROM {_BAND_PROBABILITIES} GROUP BY 1, 2
"""

BAND_AUC = f"""
SELECT label AS risk_category, count(*) FILTER (actual = label) AS n_positive,
       count(*) FILTER (actual <> label) AS n_negative,
       (sum(mean_rank) FILTER (actual = label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM {_BAND_PROBABILITIES} WINDOW rising AS (PARTITION BY label ORDER BY probability)
)
GROUP BY label
"""


def _feature_contributions_sql(relation: str, key_col: str) -> str:
    def weight_sql(term: str) -> str:
        return (
            f"(SELECT coalesce(sum(w_days), 0) FROM model_weights WHERE term = {term})"
        )

    return f"""(
        SELECT {key_col} AS case_id,
               coalesce(r.player_age * {weight_sql("'player_age'")}, {weight_sql("'age_missing'")})
                   AS player_age,
               {weight_sql("'player_position=' || r.player_position")} AS player_position,
               {weight_sql("'injury=' || r.injury")} AS injury
        FROM {relation} r
    ) UNPIVOT (part FOR feature IN (player_age, player_position, injury))"""


FEATURE_EFFECTS = f"""
WITH usual AS (
    SELECT feature, avg(part) AS mean FROM {_feature_contributions_sql(CLEANED_WITH_DAYS, "record_id")} GROUP BY feature
), effects AS (
    SELECT case_id, feature, part - coalesce(mean, 0) AS effect_days,
           (SELECT coalesce(sum(w_days), 0) FROM model_weights WHERE term = 'intercept')
               + (SELECT coalesce(sum(mean), 0) FROM usual) AS base_days
    FROM {_feature_contributions_sql("open_cases", "case_id")} LEFT JOIN usual USING (feature)
)
SELECT *, base_days + sum(effect_days) OVER (PARTITION BY case_id) AS predicted_days FROM effects
"""
