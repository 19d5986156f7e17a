-- Poll messages that cannot be parsed into markers, with the reason.
WITH split AS (
  SELECT msg_id, msg_key, value, strpos(value, '~') AS sep FROM feed_polls
), parts AS (
  SELECT msg_id, msg_key, sep,
    CASE WHEN sep > 0 THEN substr(value, 1, sep - 1) END AS time_text,
    CASE WHEN sep > 0 THEN substr(value, sep + 1) END AS payload
  FROM split
)
SELECT msg_id, msg_key,
  CASE
    WHEN sep = 0 THEN 'no_separator'
    WHEN NOT regexp_matches(time_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
      OR try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
    WHEN coalesce(json_type(payload, '$.markers'), '') <> 'ARRAY' THEN 'no_markers'
  END AS reason
FROM parts
WHERE sep = 0
  OR NOT regexp_matches(time_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
  OR try_strptime(time_text, '%Y-%m-%d %H:%M:%S') IS NULL
  OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
  OR coalesce(json_type(payload, '$.markers'), '') <> 'ARRAY'
