-- Invalid readings with the first rule each breaks.
SELECT day_id, split, reason
FROM (
    SELECT day_id, split,
        CASE
            WHEN features IS NULL THEN 'null_features'
            WHEN len(features) <> 11 THEN 'width'
            WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_element'
            WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
        END AS reason
    FROM load_days
)
WHERE reason IS NOT NULL
