-- The by-time means table after upserting the cleaned quarter-hour means.
WITH {archive_readings}, {cleaned_means}
SELECT measure, bucket, latitude, longitude, value FROM cleaned_means
UNION ALL
SELECT m.measure, m.bucket, m.latitude, m.longitude, m.value FROM means_store m
WHERE NOT EXISTS (
  SELECT 1 FROM cleaned_means c
  WHERE c.measure IS NOT DISTINCT FROM m.measure AND c.bucket IS NOT DISTINCT FROM m.bucket
    AND c.latitude IS NOT DISTINCT FROM m.latitude AND c.longitude IS NOT DISTINCT FROM m.longitude)
