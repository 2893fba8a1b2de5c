"""DuckDB SQL equivalents of the final monitor outputs in :mod:`sideline.plans.streams`.

The other streams produce the same rows as their batch queries and reuse those queries' SQL.
"""

from sideline.plans.shared_sql import CLEANED

WEEKLY_FEED_QUALITY = f"""
SELECT feed, date_trunc('week', reported_at)::DATE AS week_start, count(*) AS n,
       count(*) - count(DISTINCT record_id) AS duplicate_rows,
       count(*) - count(days) AS missing_days,
       count(*) - count(player_age) AS missing_age, missing_days / n AS missing_days_fraction
FROM {CLEANED} GROUP BY 1, 2
"""

FOUR_WEEK_KPIS = f"""
SELECT league, date_trunc('week', injured_on)::DATE - back AS window_start, count(*) AS n_records,
       count(days) AS n_known, sum(days) AS total_days, avg(days) AS mean_days
FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM {CLEANED} WHERE injured_on IS NOT NULL)
GROUP BY 1, 2
"""
