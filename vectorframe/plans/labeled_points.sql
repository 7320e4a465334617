-- Every reading's raw features with its first target as label.
SELECT day_id, split, targets[1] AS label, features FROM load_days
