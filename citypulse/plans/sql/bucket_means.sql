-- Mean per series (measure and position text) and quarter hour.
WITH {archive_readings}
SELECT measure, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, latitude, longitude, avg(value) AS value
FROM readings GROUP BY ALL
