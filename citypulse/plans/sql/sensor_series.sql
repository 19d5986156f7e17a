-- Every stored series in (measure, position, bucket) order.
SELECT measure, bucket, latitude, longitude, value FROM means_store
ORDER BY measure NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, bucket NULLS FIRST
