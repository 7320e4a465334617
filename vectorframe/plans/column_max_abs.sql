-- Largest absolute value per feature position and split over valid readings.
WITH cells AS (
    SELECT split, unnest(features) AS x, generate_subscripts(features, 1) AS pos
    FROM load_days
    WHERE features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
)
SELECT split, (pos - 1)::INTEGER AS pos, max(abs(x)) AS max_abs
FROM cells
GROUP BY split, pos
