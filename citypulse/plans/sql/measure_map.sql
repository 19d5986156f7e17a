-- The whole stored means table (no measure or bucket filter).
SELECT measure, bucket, latitude, longitude, value FROM means_store
