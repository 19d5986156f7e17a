-- Filled quarter-hour slots per measure and day of the pooled cleaned profile.
WITH {archive_readings}, {cleaned_means}, {pooled_profiles}
SELECT measure, day, CAST(count(*) AS INTEGER) AS slots, count(*) = 96 AS complete
FROM slot_values GROUP BY measure, day
