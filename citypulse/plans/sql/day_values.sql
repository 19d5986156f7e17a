-- Every filled slot of every pooled daily profile, with its HH:mm start.
WITH {archive_readings}, {cleaned_means}, {pooled_profiles}
SELECT measure, day, slot, printf('%02d:%02d', slot * 15 // 60, slot * 15 % 60) AS time_label, value
FROM slot_values
