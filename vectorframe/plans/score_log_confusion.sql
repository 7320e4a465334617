-- Confusion counts per model from the latest score of each image.
WITH latest AS (
    SELECT image_id, model_tag, arg_max(struct_pack(label := label, probs := probs), (scored_at, score_id)) AS s
    FROM digit_scores GROUP BY image_id, model_tag
),
usable AS (
    SELECT model_tag, s.label AS label, s.probs AS probs,
        (list_position(s.probs, list_max(s.probs)) - 1)::INTEGER AS prediction
    FROM latest
    WHERE s.label IS NOT NULL AND s.probs IS NOT NULL AND len(s.probs) = 10
      AND len(list_filter(s.probs, lambda p: p IS NULL OR isnan(p))) = 0
)
SELECT model_tag, label, prediction, count(*)::BIGINT AS n FROM usable GROUP BY ALL
