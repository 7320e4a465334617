-- Every reading with the latest demand of its meter that had arrived before the day began.
WITH known AS (
    SELECT day_id, meter_id, day, loaded_at, targets[1] AS demand FROM load_days
    WHERE targets[1] IS NOT NULL AND isfinite(targets[1])
),
found AS (
    SELECT r.day_id, k.demand, k.day, r.day AS asked,
        row_number() OVER (PARTITION BY r.day_id ORDER BY k.day DESC NULLS LAST, k.loaded_at DESC, k.day_id DESC) AS rn
    FROM load_days r
    LEFT JOIN known k ON k.meter_id = r.meter_id AND k.day < r.day AND k.loaded_at < r.day::TIMESTAMP
)
SELECT day_id, demand AS known_demand, (asked - day)::INT AS age_days FROM found WHERE rn = 1
