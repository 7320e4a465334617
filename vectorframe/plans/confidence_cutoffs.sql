-- Per model and confidence: images scored with at least that confidence, and wrong ones.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, model_tag ORDER BY scored_at DESC, score_id DESC) AS rn FROM digit_scores
),
usable AS (
    SELECT model_tag, list_max(probs) AS cutoff, (list_position(probs, list_max(probs)) - 1 <> label)::INT AS wrong
    FROM latest
    WHERE rn = 1 AND label IS NOT NULL AND len(probs) = 10 AND len(list_filter(probs, lambda x: x IS NULL OR isnan(x))) = 0
)
SELECT DISTINCT model_tag, cutoff, count(*) OVER upto AS n, (sum(wrong) OVER upto)::BIGINT AS n_wrong
FROM usable
WINDOW upto AS (PARTITION BY model_tag ORDER BY cutoff DESC)
