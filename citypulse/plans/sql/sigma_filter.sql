-- Readings strictly within two stored standard deviations of the stored mean.
WITH {archive_readings}
SELECT r.measure, r.latitude, r.longitude, r.ts, r.value
FROM readings r JOIN stats_store s ON s.measure = r.measure
WHERE s.stddev > 0 AND abs(r.value - s.mean) < 2 * s.stddev
