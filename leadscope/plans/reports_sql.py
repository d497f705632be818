"""DuckDB SQL stating what the traffic, reach and quality reports return."""

from leadscope.plans.profiling_sql import PROFILE_FACTS_CTE

# Visitor id and segment-token expressions of the log format.
VISITOR = "coalesce(split_part(list_filter(string_split(custom_targeting, ';'), lambda t: contains(t, 'jy='))[1], '=', 2), '')"
TOKENS = (
    "coalesce(list_sort(list_distinct(list_filter(CASE WHEN contains(audience_segment_ids, ',') "
    "THEN string_split(audience_segment_ids, ',') ELSE string_split(audience_segment_ids, '|') END, "
    "lambda t: t <> ''))), []::VARCHAR[])"
)
UTC_TIME = "(event_time AT TIME ZONE 'UTC')"
FILE_HOUR = "strptime(substr(file_name, 5, 11), '%Y%m%d_%H')"
SLOT_INDEX_CTE = """
clean AS (
  SELECT DISTINCT slot, CAST(trim(segment_id) AS BIGINT) AS segment_id, segment_name FROM segment_catalog
  WHERE NOT contains(segment_id, 'NULL') AND regexp_matches(trim(segment_id), '^[+-]?[0-9]+$')
), idx AS (SELECT segment_id, max(slot) AS slot FROM clean GROUP BY segment_id)"""

HOURLY_IMPRESSIONS_BY_METRO_SQL = f"""
SELECT date_trunc('hour', {UTC_TIME}) AS hour, metro_id, count(*) AS n_rows,
       count(DISTINCT nullif({VISITOR}, '')) AS visitors
FROM impressions GROUP BY 1, 2
"""

DAILY_VISITORS_BY_METRO_SQL = f"""
SELECT CAST({UTC_TIME} AS DATE) AS day, metro_id, count(DISTINCT nullif({VISITOR}, '')) AS visitors, count(*) AS n_rows
FROM impressions GROUP BY 1, 2
"""

ANONYMOUS_TRAFFIC_BY_METRO_SQL = f"""
SELECT metro_id, count(*) AS n_rows, count(*) FILTER (WHERE {VISITOR} = '') AS anonymous_rows,
       (count(*) FILTER (WHERE {VISITOR} = ''))::DOUBLE / count(*) AS share
FROM impressions GROUP BY metro_id
"""

TOP_VISITORS_BY_IMPRESSIONS_SQL = f"""
WITH v AS (
  SELECT {VISITOR} AS user_id, count(*) AS n_rows, count(DISTINCT metro_id) AS n_metros
  FROM impressions WHERE {VISITOR} <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, user_id) AS INTEGER) AS rank, user_id, n_rows, n_metros
FROM v QUALIFY rank <= 20
"""

MULTI_METRO_VISITORS_SQL = f"""
SELECT {VISITOR} AS user_id, CAST(count(DISTINCT metro_id) AS INTEGER) AS n_metros, list_sort(list(DISTINCT metro_id)) AS metros
FROM impressions WHERE {VISITOR} <> '' GROUP BY 1 HAVING count(DISTINCT metro_id) >= 2
"""

LINE_ITEM_LEAD_REACH_SQL = PROFILE_FACTS_CTE + f""",
leads AS (SELECT DISTINCT user_id FROM profiles WHERE label = 1 AND user_id <> ''),
r AS (SELECT line_item_id, {VISITOR} AS user_id FROM impressions),
agg AS (
  SELECT line_item_id, count(*) AS n_rows,
         count(DISTINCT nullif(user_id, '')) AS visitors,
         count(DISTINCT CASE WHEN user_id IN (SELECT user_id FROM leads) THEN user_id END) AS lead_visitors
  FROM r GROUP BY line_item_id
)
SELECT line_item_id, n_rows, visitors, lead_visitors,
       CASE WHEN visitors > 0 THEN lead_visitors::DOUBLE / visitors END AS lead_share
FROM agg
"""

LEAD_RATE_BY_METRO_SQL = PROFILE_FACTS_CTE + """
SELECT metro_id, count(*) AS profiles, CAST(sum(label) AS BIGINT) AS positives, sum(label)::DOUBLE / count(*) AS lead_rate
FROM profiles GROUP BY metro_id
"""

PROFILE_SIZE_HISTOGRAM_SQL = PROFILE_FACTS_CTE + """
SELECT CAST(len(feature_idx) AS INTEGER) AS n_features, count(*) AS profiles, CAST(sum(label) AS BIGINT) AS positives
FROM profiles GROUP BY 1
"""

_PROFILE_IDS = PROFILE_FACTS_CTE + """,
carried AS (
  SELECT p.user_id, p.metro_id, p.label, i.segment_id
  FROM profiles p CROSS JOIN unnest(p.segments) AS u(token)
  JOIN idx i ON CAST(i.segment_id AS VARCHAR) = u.token
)"""

SEGMENT_REACH_SQL = _PROFILE_IDS + """
SELECT i.segment_id, count(c.segment_id) AS profiles, count(DISTINCT nullif(c.user_id, '')) AS visitors,
       CAST(coalesce(sum(c.label), 0) AS BIGINT) AS positives
FROM idx i LEFT JOIN carried c ON c.segment_id = i.segment_id GROUP BY i.segment_id
"""

SEGMENT_REACH_BY_METRO_SQL = _PROFILE_IDS + """
SELECT metro_id, segment_id, count(DISTINCT user_id) AS visitors
FROM carried WHERE user_id <> '' GROUP BY metro_id, segment_id
"""

SEGMENT_LIFT_SQL = _PROFILE_IDS + """,
overall AS (SELECT sum(label)::DOUBLE / count(*) AS r FROM profiles),
per AS (
  SELECT segment_id, count(*) AS profiles_with, CAST(sum(label) AS BIGINT) AS positives_with
  FROM carried WHERE segment_id NOT IN (SELECT segment_id FROM segment_roles) GROUP BY segment_id
)
SELECT segment_id, profiles_with, positives_with, positives_with::DOUBLE / profiles_with AS rate_with,
       CASE WHEN (SELECT r FROM overall) > 0 THEN (positives_with::DOUBLE / profiles_with) / (SELECT r FROM overall) END AS lift
FROM per
"""

SEGMENT_COOCCURRENCE_SQL = _PROFILE_IDS + """,
feat AS (SELECT DISTINCT user_id, metro_id, segment_id FROM carried WHERE segment_id NOT IN (SELECT segment_id FROM segment_roles))
SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, count(*) AS profiles
FROM feat a JOIN feat b ON a.user_id = b.user_id AND a.metro_id = b.metro_id AND a.segment_id < b.segment_id
GROUP BY 1, 2
"""

UNKNOWN_SEGMENT_IDS_SQL = f"""
WITH {SLOT_INDEX_CTE.strip()},
rows AS (SELECT {VISITOR} AS user_id, unnest({TOKENS}) AS token FROM impressions)
SELECT token, count(*) AS n_rows, count(DISTINCT nullif(user_id, '')) AS n_visitors,
       token IN (SELECT CAST(segment_id AS VARCHAR) FROM segment_roles) AS in_roles
FROM rows WHERE token NOT IN (SELECT CAST(segment_id AS VARCHAR) FROM idx)
GROUP BY token
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT file_name, CAST(date_diff('hour', date_trunc('hour', {UTC_TIME}), {FILE_HOUR}) AS INTEGER) AS late FROM impressions)
SELECT file_name, count(*) AS late_rows, max(late) AS max_late_hours FROM r WHERE late > 0 GROUP BY file_name
"""

DEDUPE_IMPRESSIONS_SQL = "SELECT DISTINCT * FROM impressions"

LOG_QUALITY_REPORT_SQL = f"""
WITH {SLOT_INDEX_CTE.strip()},
known AS (SELECT CAST(segment_id AS VARCHAR) AS token FROM idx),
r0 AS (SELECT *, {TOKENS} AS toks, row_number() OVER () AS rid FROM impressions),
unk AS (
  SELECT DISTINCT rid FROM (SELECT rid, unnest(toks) AS token FROM r0)
  WHERE token NOT IN (SELECT token FROM known)
),
r AS (SELECT r0.*, rid IN (SELECT rid FROM unk) AS has_unknown FROM r0),
d AS (SELECT file_name AS f, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM impressions) GROUP BY file_name),
agg AS (
  SELECT file_name, count(*) AS n_rows,
         count(*) FILTER (WHERE {VISITOR} = '') AS anonymous,
         count(*) FILTER (WHERE custom_targeting IS NULL) AS null_targeting,
         count(*) FILTER (WHERE len(toks) = 0) AS no_segments,
         count(*) FILTER (WHERE NOT regexp_matches(metro_id, '^[0-9]+$')) AS bad_metro_id,
         count(*) FILTER (WHERE has_unknown) AS unknown_token_rows,
         count(*) FILTER (WHERE {UTC_TIME} < {FILE_HOUR}) AS late_rows
  FROM r GROUP BY file_name
)
SELECT file_name, n_rows, distinct_rows, anonymous, null_targeting, no_segments, bad_metro_id, unknown_token_rows, late_rows
FROM agg JOIN d ON d.f = agg.file_name
"""

APPROX_HEAVY_HITTER_VISITORS_SQL = f"""
WITH c AS (SELECT {VISITOR} AS user_id, count(*) AS est_rows FROM impressions GROUP BY 1)
SELECT user_id, est_rows FROM c WHERE user_id <> '' AND est_rows >= 0.01 * (SELECT count(*) FROM impressions)
"""


METRO_NAME_CONFLICTS_SQL = """
SELECT 'id_with_many_names' AS kind, metro_id AS value, list_sort(list(DISTINCT metro)) AS others, count(*) AS n_rows
FROM impressions WHERE metro_id IS NOT NULL GROUP BY metro_id HAVING count(DISTINCT metro) >= 2
UNION ALL
SELECT 'name_with_many_ids', metro, list_sort(list(DISTINCT metro_id)), count(*)
FROM impressions WHERE metro IS NOT NULL GROUP BY metro HAVING count(DISTINCT metro_id) >= 2
"""
