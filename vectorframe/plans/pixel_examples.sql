-- Valid labelled images as pixels in [0, 1] and a one-hot class vector.
SELECT image_id, split,
    list_transform(pixels, lambda p: p::DOUBLE / 255.0::DOUBLE) AS x,
    list_transform(range(10), lambda c: CASE WHEN c = label THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS y
FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) = 0 AND label IS NOT NULL AND label BETWEEN 0 AND 9
