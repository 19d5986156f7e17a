-- One reading per numeric rule field of each archived record.
WITH {archive_readings}
SELECT measure, latitude, longitude, ts, value FROM readings
