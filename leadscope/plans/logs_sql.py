"""DuckDB SQL stating what the raw delivery-line jobs return."""

_CLASSIFIED = r"""
WITH h AS (SELECT file_name, line AS header, substr(line, 5, 1) AS d FROM log_lines WHERE line_no = 1),
l AS (
  SELECT l.file_name, l.line_no, l.line, h.header, h.d, l.line = h.header AS is_header,
         string_split(l.line, h.d) AS f, string_split(h.header, h.d) AS names
  FROM log_lines l JOIN h ON h.file_name = l.file_name
), c AS (
  SELECT *, CASE WHEN line = '' THEN 0 ELSE len(f) END AS n_fields,
         f[list_position(names, 'Time')] AS t
  FROM l
), k AS (
  SELECT *,
    CASE WHEN is_header THEN 'header' WHEN line = '' THEN 'empty' WHEN n_fields <> len(names) THEN 'field_count'
         WHEN NOT regexp_matches(t, '^\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}$') OR try_strptime(t, '%Y-%m-%d-%H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason
  FROM c
)"""

LOG_FILE_INVENTORY_SQL = _CLASSIFIED + """
SELECT file_name, any_value(d) AS delimiter, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE NOT is_header AND line <> '' AND n_fields <> len(names)) AS short_lines,
       count(*) - count(*) FILTER (WHERE is_header) - count(*) FILTER (WHERE line = '')
         - count(*) FILTER (WHERE NOT is_header AND line <> '' AND n_fields <> len(names)) AS data_lines
FROM k GROUP BY file_name
"""

DROP_HEADER_ROWS_SQL = _CLASSIFIED + "\nSELECT file_name, line_no, line FROM k WHERE NOT is_header"

QUARANTINE_LOG_LINES_SQL = _CLASSIFIED + """
SELECT file_name, line_no, line, reason, CAST(n_fields AS INTEGER) AS n_fields FROM k WHERE reason IS NOT NULL AND reason <> 'header'
"""

# Typed rows of the good lines; ids empty -> NULL, text fields kept as written, time as UTC.
INGEST_ROWS_CTE = _CLASSIFIED + """,
rows AS (
  SELECT file_name, line_no,
         timezone('UTC', strptime(t, '%Y-%m-%d-%H:%M:%S')) AS event_time,
         TRY_CAST(nullif(f[list_position(names, 'LineItemId')], '') AS BIGINT) AS line_item_id,
         TRY_CAST(nullif(f[list_position(names, 'CreativeId')], '') AS BIGINT) AS creative_id,
         TRY_CAST(nullif(f[list_position(names, 'AdUnitId')], '') AS BIGINT) AS ad_unit_id,
         coalesce(f[list_position(names, 'CustomTargeting')], '') AS custom_targeting,
         coalesce(f[list_position(names, 'Metro')], '') AS metro,
         coalesce(f[list_position(names, 'MetroId')], '') AS metro_id,
         coalesce(f[list_position(names, 'DeviceCategory')], '') AS device_category,
         coalesce(f[list_position(names, 'Browser')], '') AS browser,
         coalesce(f[list_position(names, 'AudienceSegmentIds')], '') AS audience_segment_ids
  FROM k WHERE reason IS NULL
)"""

INGEST_LOG_FILES_SQL = INGEST_ROWS_CTE + "\nSELECT * FROM rows"


def _score_new_log_files() -> str:
    from leadscope.plans.scoring_sql import scored_profiles_sql

    scored = scored_profiles_sql("v2").strip()
    body = scored[len("WITH "):].replace("FROM impressions", "FROM new_rows")
    return "WITH new_rows AS (" + INGEST_LOG_FILES_SQL + "),\n" + body + "\nSELECT user_id, metro_id, model_id, score FROM scored"


# The new day's parsed rows stand in for impressions in the scoring statement.
SCORE_NEW_LOG_FILES_SQL = _score_new_log_files()
