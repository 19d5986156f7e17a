-- Mean, and spread around the constant 19 as the original statistics job stored it.
WITH {archive_readings}
SELECT measure, avg(value) AS mean,
  CASE WHEN count(*) > 1 THEN sqrt(sum((value - 19.0) * (value - 19.0)) / (count(*) - 1)) END AS stddev
FROM readings GROUP BY measure
