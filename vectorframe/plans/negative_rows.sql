-- Train readings whose first target is below 0.5.
SELECT day_id FROM load_days
WHERE split = 'train' AND targets[1] IS NOT NULL AND NOT isnan(targets[1]) AND targets[1] < 0.5
