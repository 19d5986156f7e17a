-- Shared common-table expressions: archive lines -> records -> readings.
-- A usable line is one complete JSON object with a string tags and a
-- string requesttime shaped yyyy-MM-dd HH:mm:ss; every numeric rule field of
-- the record's tag present as a JSON string gives one reading.
checked AS (
  SELECT file, line, year, month,
    CASE
      WHEN line IS NULL OR regexp_matches(line, '^\s*$') THEN 'empty'
      WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'bad_json'
      WHEN coalesce(json_type(line, '$.tags'), '') <> 'VARCHAR' THEN 'no_tags'
      WHEN coalesce(json_type(line, '$.requesttime'), '') <> 'VARCHAR'
        OR NOT regexp_matches(json_extract_string(line, '$.requesttime'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
        OR try_strptime(json_extract_string(line, '$.requesttime'), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason
  FROM archive_lines
),
records AS (
  SELECT line, year, month,
    strptime(json_extract_string(line, '$.requesttime'), '%Y-%m-%d %H:%M:%S') AS request_time,
    json_extract_string(line, '$.title') AS title,
    json_extract_string(line, '$.tags') AS tags,
    json_extract_string(line, '$.latitude') AS latitude,
    json_extract_string(line, '$.longitude') AS longitude
  FROM checked WHERE reason IS NULL
),
numeric_rules AS (
  SELECT DISTINCT tag, field FROM extraction_rules WHERE numeric AND field IS NOT NULL
),
field_texts AS (
  SELECT r.tags, r.latitude, r.longitude, r.request_time, n.field,
    json_extract_string(r.line, '$."' || n.field || '"') AS txt
  FROM records r JOIN numeric_rules n ON n.tag = r.tags
  WHERE json_type(r.line, '$."' || n.field || '"') = 'VARCHAR'
),
field_values AS (
  SELECT *,
    CASE WHEN field = 'parking' THEN
           CASE txt WHEN 'parking' THEN 1.0 WHEN 'parking_off' THEN 0.0 END
         WHEN regexp_matches(regexp_extract(txt, '^(-?[0-9.]*)', 1), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
           THEN CAST(regexp_extract(txt, '^(-?[0-9.]*)', 1) AS DOUBLE)
    END AS value
  FROM field_texts
),
readings AS (
  SELECT field AS measure, latitude, longitude, request_time AS ts, value
  FROM field_values WHERE value IS NOT NULL
)
