-- Sample standard deviation of each measure's readings around its mean.
WITH {archive_readings}
SELECT measure, count(*) AS n, stddev_samp(value) AS stddev
FROM readings GROUP BY measure
