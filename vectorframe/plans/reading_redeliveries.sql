-- Readings delivered again with the same meter, day, features and targets, with their first delivery.
WITH g AS (
    SELECT meter_id, day, features, targets, day_id, loaded_at,
        first_value(day_id) OVER (PARTITION BY meter_id, day, features, targets ORDER BY loaded_at, day_id) AS first_day_id,
        count(*) OVER (PARTITION BY meter_id, day, features, targets) AS deliveries
    FROM load_days
)
SELECT day_id, meter_id, day, first_day_id, deliveries::BIGINT AS deliveries
FROM g
WHERE deliveries > 1 AND day_id <> first_day_id
