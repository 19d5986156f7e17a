-- Quarter-hour means of the readings kept by the stored statistics.
cleaned_means AS (
  SELECT r.measure, time_bucket(INTERVAL 15 MINUTE, r.ts) AS bucket, r.latitude, r.longitude, avg(r.value) AS value
  FROM readings r JOIN stats_store s ON s.measure = r.measure
  WHERE s.stddev > 0 AND abs(r.value - s.mean) < 2 * s.stddev
  GROUP BY ALL
)
