-- Temperature readings only.
WITH {archive_readings}
SELECT measure, latitude, longitude, ts, value FROM readings WHERE measure = 'temperature'
