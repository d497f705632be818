"""DuckDB SQL stating what the forecasting jobs return, over tables registered as views."""

from leadscope.plans.logs_sql import INGEST_LOG_FILES_SQL

DAILY_LEAD_EXAMPLES_SQL = """
WITH rows AS (
  SELECT coalesce(split_part(list_filter(string_split(custom_targeting, ';'), lambda t: contains(t, 'jy='))[1], '=', 2), '') AS user_id,
         metro_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN contains(audience_segment_ids, ',') THEN string_split(audience_segment_ids, ',')
              ELSE string_split(audience_segment_ids, '|') END AS toks
  FROM impressions WHERE event_time IS NOT NULL
), clean AS (
  SELECT DISTINCT slot, CAST(trim(segment_id) AS BIGINT) AS segment_id
  FROM segment_catalog
  WHERE NOT contains(segment_id, 'NULL') AND regexp_matches(trim(segment_id), '^[+-]?[0-9]+$')
), idx AS (
  SELECT CAST(segment_id AS VARCHAR) AS token, max(slot) - 1 AS feature_idx FROM clean
  WHERE segment_id NOT IN (SELECT segment_id FROM segment_roles) GROUP BY segment_id
), tok AS (
  SELECT user_id, metro_id, day, unnest(coalesce(toks, [NULL]::VARCHAR[])) AS token FROM rows WHERE user_id <> ''
), facts AS (
  SELECT user_id, metro_id, day, feature_idx,
         token IN (SELECT CAST(segment_id AS VARCHAR) FROM segment_roles WHERE role = 'lead') AS lead
  FROM tok LEFT JOIN idx USING (token)
), days AS (SELECT DISTINCT day FROM rows)
SELECT f.user_id, f.metro_id, d.day,
       CAST(coalesce(max(CASE WHEN f.day = d.day AND f.lead THEN 1 END), 0) AS INTEGER) AS label,
       list_sort(coalesce(list_distinct(list(f.feature_idx) FILTER (WHERE f.feature_idx IS NOT NULL AND f.day < d.day)), []::INTEGER[])) AS feature_idx
FROM facts f JOIN days d ON f.day <= d.day
GROUP BY f.user_id, f.metro_id, d.day
HAVING count(*) FILTER (WHERE f.day < d.day) > 0 AND count(*) FILTER (WHERE f.day < d.day AND f.lead) = 0
"""

SEGMENT_DRIFT_ON_NEW_DAY_SQL = f"""
WITH ids AS (
  SELECT segment_id, count(DISTINCT model_id) FILTER (WHERE weight <> 0) AS models_using
  FROM model_weights WHERE version = 'v2' GROUP BY segment_id
), parsed AS ({INGEST_LOG_FILES_SQL}), log AS (
  SELECT CAST(CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS day, audience_segment_ids AS field
  FROM impressions WHERE event_time IS NOT NULL
  UNION ALL SELECT 'new', audience_segment_ids FROM parsed
), totals AS (SELECT day, count(*) AS total FROM log GROUP BY day),
tok AS (
  SELECT day, unnest(list_distinct(CASE WHEN contains(field, ',') THEN string_split(field, ',') ELSE string_split(field, '|') END)) AS token FROM log
), carried AS (SELECT day, token, count(*) AS n FROM tok GROUP BY day, token),
shares AS (
  SELECT segment_id, models_using, t.day, coalesce(n, 0) / total AS share
  FROM ids CROSS JOIN totals t LEFT JOIN carried c ON c.day = t.day AND c.token = CAST(segment_id AS VARCHAR)
), stats AS (
  SELECT segment_id, models_using, avg(share) FILTER (WHERE day <> 'new') AS mean_share,
         stddev_samp(share) FILTER (WHERE day <> 'new') AS sd_share, max(share) FILTER (WHERE day = 'new') AS new_share,
         min(share) FILTER (WHERE day <> 'new') < max(share) FILTER (WHERE day <> 'new') AS moved
  FROM shares GROUP BY segment_id, models_using
)
SELECT segment_id, mean_share, sd_share, new_share,
       CASE WHEN moved THEN (new_share - mean_share) / sd_share END AS z, models_using
FROM stats
"""
