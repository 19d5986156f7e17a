-- The means table after upserting the unfiltered quarter-hour means.
WITH {archive_readings},
new_means AS (
  SELECT measure, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, latitude, longitude, avg(value) AS value
  FROM readings GROUP BY ALL
)
SELECT measure, bucket, latitude, longitude, value FROM new_means
UNION ALL
SELECT m.measure, m.bucket, m.latitude, m.longitude, m.value FROM means_store m
WHERE NOT EXISTS (
  SELECT 1 FROM new_means c
  WHERE c.measure IS NOT DISTINCT FROM m.measure AND c.bucket IS NOT DISTINCT FROM m.bucket
    AND c.latitude IS NOT DISTINCT FROM m.latitude AND c.longitude IS NOT DISTINCT FROM m.longitude)
