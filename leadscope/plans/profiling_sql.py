"""DuckDB SQL stating what the profiling jobs return, over tables registered as views.

Tests run each statement and compare it with the Spark job of the same name.
"""

# Visitor id expression and token-split expression of the log format.
EXTRACT_USER_ID_SQL = """
SELECT event_time, file_name, custom_targeting,
       coalesce(split_part(list_filter(string_split(custom_targeting, ';'), lambda t: contains(t, 'jy='))[1], '=', 2), '') AS user_id
FROM impressions
"""

SPLIT_SEGMENT_IDS_SQL = """
SELECT event_time, file_name, audience_segment_ids,
       coalesce(list_sort(list_distinct(list_filter(
         CASE WHEN contains(audience_segment_ids, ',') THEN string_split(audience_segment_ids, ',')
              ELSE string_split(audience_segment_ids, '|') END, lambda t: t <> ''))), []::VARCHAR[]) AS segments
FROM impressions
"""

USER_SEGMENT_PROFILES_SQL = """
WITH rows AS (
  SELECT coalesce(split_part(list_filter(string_split(custom_targeting, ';'), lambda t: contains(t, 'jy='))[1], '=', 2), '') AS user_id,
         metro_id,
         CASE WHEN contains(audience_segment_ids, ',') THEN string_split(audience_segment_ids, ',')
              ELSE string_split(audience_segment_ids, '|') END AS toks
  FROM impressions
), tok AS (
  SELECT user_id, metro_id, unnest(coalesce(toks, [NULL]::VARCHAR[])) AS token FROM rows
)
SELECT user_id, metro_id,
       list_sort(coalesce(list_distinct(list(token) FILTER (WHERE token IS NOT NULL AND token <> '')), []::VARCHAR[])) AS segments
FROM tok GROUP BY user_id, metro_id
"""

# Common table expressions ending in `profiles` (segments, label, features per profile).
PROFILE_FACTS_CTE = """
WITH rows AS (
  SELECT coalesce(split_part(list_filter(string_split(custom_targeting, ';'), lambda t: contains(t, 'jy='))[1], '=', 2), '') AS user_id,
         metro_id,
         CASE WHEN contains(audience_segment_ids, ',') THEN string_split(audience_segment_ids, ',')
              ELSE string_split(audience_segment_ids, '|') END AS toks
  FROM impressions
), tok AS (
  SELECT user_id, metro_id, nullif(token, '') AS token
  FROM (SELECT user_id, metro_id, unnest(coalesce(toks, [NULL]::VARCHAR[])) AS token FROM rows)
), clean AS (
  SELECT DISTINCT slot, CAST(trim(segment_id) AS BIGINT) AS segment_id, segment_name
  FROM segment_catalog
  WHERE NOT contains(segment_id, 'NULL') AND regexp_matches(trim(segment_id), '^[+-]?[0-9]+$')
), idx AS (
  SELECT segment_id, max(slot) AS slot FROM clean GROUP BY segment_id
), roles AS (
  SELECT CAST(segment_id AS VARCHAR) AS token, max(CASE WHEN role = 'lead' THEN 1 ELSE 0 END) AS lead FROM segment_roles GROUP BY 1
), facts AS (
  SELECT t.user_id, t.metro_id, t.token,
         i.slot IS NOT NULL AS in_catalog,
         r.token IS NOT NULL AS is_role,
         coalesce(r.lead, 0) AS is_lead,
         CASE WHEN r.token IS NULL THEN i.slot - 1 END AS feature_idx
  FROM tok t
  LEFT JOIN idx i ON t.token = CAST(i.segment_id AS VARCHAR)
  LEFT JOIN roles r ON t.token = r.token
), profiles AS (
  SELECT user_id, metro_id,
         list_sort(coalesce(list_distinct(list(token) FILTER (WHERE token IS NOT NULL)), []::VARCHAR[])) AS segments,
         list_sort(coalesce(list_distinct(list(token) FILTER (WHERE in_catalog)), []::VARCHAR[])) AS catalog_segments,
         list_sort(coalesce(list_distinct(list(token) FILTER (WHERE token IS NOT NULL AND NOT is_role)), []::VARCHAR[])) AS usable_segments,
         CAST(max(is_lead) AS INTEGER) AS label,
         list_sort(coalesce(list_distinct(list(feature_idx) FILTER (WHERE feature_idx IS NOT NULL)), []::INTEGER[])) AS feature_idx
  FROM facts GROUP BY user_id, metro_id
)
"""
LABEL_CONVERSIONS_SQL = PROFILE_FACTS_CTE + "SELECT user_id, metro_id, label FROM profiles"

EXCLUDE_LEAKAGE_SEGMENTS_SQL = PROFILE_FACTS_CTE + "SELECT user_id, metro_id, usable_segments AS segments FROM profiles"

KEEP_CATALOG_SEGMENTS_SQL = PROFILE_FACTS_CTE + "SELECT user_id, metro_id, catalog_segments AS segments FROM profiles"

MAP_SEGMENTS_TO_SLOTS_SQL = PROFILE_FACTS_CTE + "SELECT user_id, metro_id, feature_idx FROM profiles"

BUILD_LABELED_EXAMPLES_SQL = PROFILE_FACTS_CTE + "SELECT user_id, metro_id, label, feature_idx FROM profiles"

MULTI_HOT_FEATURES_SQL = PROFILE_FACTS_CTE + """
SELECT user_id, metro_id, (SELECT CAST(max(slot) AS INTEGER) FROM clean) AS size,
       feature_idx AS indices, list_transform(feature_idx, lambda i: 1.0::DOUBLE) AS vals
FROM profiles
"""

WINDOW_PROFILES_SQL = USER_SEGMENT_PROFILES_SQL.replace(
    "FROM impressions",
    "FROM impressions WHERE event_time >= TIMESTAMPTZ '2026-03-06 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-08 00:00:00+00'",
)

# Catalog cleaning: NULL-marked rows dropped, trimmed integer ids typed, whole rows deduplicated.
CLEAN_SEGMENT_CATALOG_SQL = """
SELECT DISTINCT slot, CAST(trim(segment_id) AS BIGINT) AS segment_id, segment_name
FROM segment_catalog
WHERE NOT contains(segment_id, 'NULL') AND regexp_matches(trim(segment_id), '^[+-]?[0-9]+$')
"""

SEGMENT_SLOT_INDEX_SQL = """
WITH clean AS (""" + CLEAN_SEGMENT_CATALOG_SQL + """)
SELECT segment_id, max(slot) AS slot, max(slot) - 1 AS feature_idx, (SELECT max(slot) FROM clean) AS vector_size
FROM clean GROUP BY segment_id
"""

CATALOG_ANOMALIES_SQL = """
WITH c AS (
  SELECT slot, segment_id AS raw_id, segment_name,
         contains(segment_id, 'NULL') AS retired,
         regexp_matches(trim(segment_id), '^[+-]?[0-9]+$') AS is_int
  FROM segment_catalog
), clean AS (
  SELECT DISTINCT slot, CAST(trim(raw_id) AS BIGINT) AS segment_id FROM c WHERE NOT retired AND is_int
)
SELECT 'retired' AS kind, slot, raw_id AS segment_id, count(*) AS n FROM c WHERE retired GROUP BY slot, raw_id
UNION ALL
SELECT 'bad_id', slot, raw_id, count(*) FROM c WHERE NOT retired AND NOT is_int GROUP BY slot, raw_id
UNION ALL
SELECT 'padded_id', slot, raw_id, count(*) FROM c WHERE NOT retired AND is_int AND trim(raw_id) <> raw_id GROUP BY slot, raw_id
UNION ALL
SELECT 'repeated_row', slot, segment_id, count(*) FROM segment_catalog GROUP BY slot, segment_id, segment_name HAVING count(*) > 1
UNION ALL
SELECT 'id_in_many_slots', NULL, CAST(segment_id AS VARCHAR), count(*) FROM clean GROUP BY segment_id HAVING count(*) > 1
UNION ALL
SELECT 'slot_with_many_ids', slot, NULL, count(*) FROM clean GROUP BY slot HAVING count(*) > 1
"""
