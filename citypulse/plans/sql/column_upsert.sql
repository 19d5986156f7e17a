-- The statistics table after setting each measure's mean from the archive.
WITH {archive_readings},
new_mean AS (SELECT measure, avg(value) AS mean FROM readings GROUP BY measure)
SELECT coalesce(s.measure, n.measure) AS measure,
  CASE WHEN n.measure IS NOT NULL THEN n.mean ELSE s.mean END AS mean, s.stddev
FROM stats_store s FULL OUTER JOIN new_mean n ON n.measure = s.measure
