-- Euclidean length of every non-null feature vector, summed left to right.
SELECT day_id,
    sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b, 0.0::DOUBLE)) AS magnitude
FROM load_days
WHERE features IS NOT NULL
