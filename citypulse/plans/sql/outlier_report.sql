-- Per measure: readings, and how many the stored statistics keep and drop.
WITH {archive_readings},
usable AS (SELECT measure, mean, stddev FROM stats_store WHERE stddev > 0)
SELECT r.measure, count(*) AS readings,
  count(*) FILTER (WHERE abs(r.value - u.mean) < 2 * u.stddev) AS kept,
  count(*) - count(*) FILTER (WHERE abs(r.value - u.mean) < 2 * u.stddev) AS dropped,
  bool_or(u.stddev IS NOT NULL) AS has_stats
FROM readings r LEFT JOIN usable u ON u.measure = r.measure
GROUP BY r.measure
