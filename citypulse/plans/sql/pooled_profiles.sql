-- Pooled quarter-hour slot values per measure and day.
slot_values AS (
  SELECT measure, CAST(bucket AS DATE) AS day,
    CAST((hour(bucket) * 60 + minute(bucket)) / 15 AS INTEGER) AS slot, avg(value) AS value
  FROM cleaned_means GROUP BY ALL
)
