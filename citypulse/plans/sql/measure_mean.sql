-- Number of readings and mean per measure over the whole archive.
WITH {archive_readings}
SELECT measure, count(*) AS n, avg(value) AS mean
FROM readings GROUP BY measure
