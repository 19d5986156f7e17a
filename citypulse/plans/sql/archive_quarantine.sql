-- Archive lines that are not usable records, with the first failing check.
WITH {archive_readings}
SELECT file, line, reason FROM checked WHERE reason IS NOT NULL
