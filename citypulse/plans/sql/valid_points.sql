-- Stored means with a position that can be drawn and a value inside (-10, 45).
SELECT measure, bucket, latitude, longitude, value FROM means_store
WHERE latitude IS NOT NULL AND latitude <> '' AND longitude IS NOT NULL
  AND coalesce(TRY_CAST(longitude AS DOUBLE) <> 0, TRUE) AND value > -10 AND value < 45
