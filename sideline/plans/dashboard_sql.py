"""DuckDB reference queries for the exact results of :mod:`sideline.plans.dashboard`."""

from sideline.plans.shared_sql import (
    BAND_LABELS,
    CLEANED,
    CLEANED_WITH_DAYS,
    band,
    cells,
)

DAYS_BY_INJURY = f"""
SELECT injury, count(*) AS n_records, count(days) AS n_known, sum(days) AS total_days,
       avg(days) AS mean_days, median(days) AS median_days, min(days) AS min_days,
       max(days) AS max_days
FROM {CLEANED} GROUP BY injury
"""

KPI_SUBTOTALS = f"""
SELECT (3 - bit_count(grouping(league, club, season)))::INTEGER AS depth, league, club, season,
       count(*) AS n_records, count(DISTINCT player_id) AS n_players, sum(days) AS total_days,
       median(days) AS median_days
FROM {CLEANED} GROUP BY ROLLUP (league, club, season)
"""

MONTHLY_TREND = f"""
WITH dated AS (
    SELECT league, date_trunc('month', injured_on)::DATE AS month_start, days
    FROM {CLEANED} WHERE injured_on IS NOT NULL
), calendar AS (
    SELECT league,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY league
)
SELECT *, total_days - lag(total_days) OVER months AS days_change,
       sum(total_days) OVER (months ROWS 11 PRECEDING) AS days_12_months
FROM (
    SELECT c.league, c.month_start, count(d.month_start) AS n_records,
           coalesce(sum(d.days), 0) AS total_days
    FROM calendar c
    LEFT JOIN dated d ON d.league IS NOT DISTINCT FROM c.league AND d.month_start = c.month_start
    GROUP BY 1, 2
)
WINDOW months AS (PARTITION BY league ORDER BY month_start)
"""

ACTIVE_INJURIES_PER_DAY = f"""
SELECT league, injured_on + day::INTEGER AS on_date, count(*) AS n_running,
       count(*) FILTER (day = 0) AS n_new
FROM (
    SELECT league, injured_on,
           unnest(range(least(ceil(days), latest - injured_on + 1)::BIGINT)) AS day
    FROM (SELECT *, max(injured_on) OVER () AS latest FROM {CLEANED})
    WHERE injured_on IS NOT NULL AND days > 0
)
GROUP BY 1, 2
"""

TOP_PLAYERS = f"""
SELECT league, season,
       (row_number() OVER (PARTITION BY league, season ORDER BY sum(days) DESC, player_id))::INTEGER
           AS place,
       player_id, first(player_name ORDER BY record_id DESC) AS player_name,
       count(*) AS n_records, sum(days) AS total_days
FROM {CLEANED_WITH_DAYS} WHERE player_id IS NOT NULL
GROUP BY league, season, player_id QUALIFY place <= 10
"""

BAND_MIX = f"""
SELECT player_position, (floor(player_age / 5) * 5)::BIGINT AS age_from, risk_category,
       count(*) FILTER ({band("days")} = risk_category) AS n, n / count(*) AS fraction
FROM (SELECT *, unnest({BAND_LABELS}) AS risk_category FROM {CLEANED_WITH_DAYS})
GROUP BY 1, 2, 3
"""

SECTION_KPIS = f"""
SELECT section, label, count(*) AS n_records, count(DISTINCT player_id) AS n_players,
       count(days) AS n_known, sum(days) AS total_days, avg(days) AS mean_days,
       avg(player_age) AS mean_age
FROM (SELECT *, NULL::VARCHAR AS total FROM {CLEANED})
UNPIVOT INCLUDE NULLS (label FOR section IN (total, season, league, player_position, injury))
GROUP BY section, label
"""

FIRST_REPORTS = """
SELECT (row_number() OVER (ORDER BY record_id))::INTEGER AS place, *
FROM injury_records QUALIFY place <= 5
"""

THIRD_PAGE_OF_LONG_ABSENCES = f"""
SELECT row_number() OVER (ORDER BY injured_on DESC NULLS LAST, days DESC, record_id) AS place,
       record_id, player_name, club, injured_on, player_age, injury, days,
       count(*) OVER () AS n_matches
FROM {CLEANED} WHERE days >= 29 AND player_age <= 23
QUALIFY place BETWEEN 51 AND 75
"""

PAGE_INDEX = f"""
SELECT (place - 1) // 50 + 1 AS page_no, count(*)::INTEGER AS n_rows,
       first(days ORDER BY place) AS first_days, first(record_id ORDER BY place) AS first_record_id,
       last(days ORDER BY place) AS last_days, last(record_id ORDER BY place) AS last_record_id
FROM (
    SELECT *, row_number() OVER (ORDER BY days DESC NULLS LAST, record_id) AS place
    FROM (SELECT DISTINCT record_id, days FROM {CLEANED})
)
GROUP BY 1
"""

KEYWORD_SEARCH_RESULTS = f"""
SELECT record_id, player_name, player_position, injury, days, matched_columns
FROM injury_records JOIN (
    SELECT row_key AS record_id,
           string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS matched_columns
    FROM (SELECT *, unnest(['back', 'turf']) AS word
          FROM {cells("injury_records", keep="record_id")})
    WHERE kind = 'VARCHAR' AND contains(translate(text, 'BACKTURF', 'backturf'), word)
    GROUP BY row_key HAVING count(DISTINCT word) = 2
) USING (record_id)
"""
