-- One copy of each archive row written twice.
SELECT DISTINCT file, line, year, month FROM archive_lines
