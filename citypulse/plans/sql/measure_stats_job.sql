-- The statistics table after storing every measure's mean and sample stddev.
WITH {archive_readings},
fresh AS (SELECT measure, avg(value) AS mean, stddev_samp(value) AS stddev FROM readings GROUP BY measure)
SELECT coalesce(s.measure, n.measure) AS measure,
  CASE WHEN n.measure IS NOT NULL THEN n.mean ELSE s.mean END AS mean,
  CASE WHEN n.measure IS NOT NULL THEN n.stddev ELSE s.stddev END AS stddev
FROM stats_store s FULL OUTER JOIN fresh n ON n.measure = s.measure
