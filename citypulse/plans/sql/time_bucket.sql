-- Readings with their quarter-hour bucket (aligned to midnight UTC).
WITH {archive_readings}
SELECT measure, latitude, longitude, ts, value, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket FROM readings
