-- Images whose label is missing or differs from the class that both models predict.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, model_tag ORDER BY scored_at DESC, score_id DESC) AS rn FROM digit_scores
),
usable AS (
    SELECT image_id, model_tag, (list_position(probs, list_max(probs)) - 1)::INT AS prediction, list_max(probs) AS p
    FROM latest
    WHERE rn = 1 AND len(probs) = 10 AND len(list_filter(probs, lambda x: x IS NULL OR isnan(x))) = 0
)
SELECT i.image_id, i.split, i.label, b.prediction AS suggested, least(b.p, c.p) AS certainty
FROM digit_images i
JOIN usable b ON b.image_id = i.image_id AND b.model_tag = 'baseline'
JOIN usable c ON c.image_id = i.image_id AND c.model_tag = 'candidate' AND c.prediction = b.prediction
WHERE i.label IS NULL OR i.label <> b.prediction
