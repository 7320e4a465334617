-- Images and valid images per split and label.
SELECT split, label, count(*)::BIGINT AS n,
    count(*) FILTER (WHERE pixels IS NOT NULL AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) = 0)::BIGINT AS n_valid
FROM digit_images
GROUP BY split, label
