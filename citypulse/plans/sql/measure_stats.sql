-- The stored statistics rows.
SELECT measure, mean, stddev FROM stats_store
