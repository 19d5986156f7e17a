-- Every stored centroid, slot by slot.
SELECT measure, cluster_id, CAST(slot AS INTEGER) AS slot,
  printf('%02d:%02d', slot * 15 // 60, slot * 15 % 60) AS time_label, value
FROM (SELECT DISTINCT measure, cluster_id, values FROM center_store),
  LATERAL (SELECT generate_subscripts(values, 1) - 1 AS slot, unnest(values) AS value)
