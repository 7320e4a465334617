-- Images the classifier cannot take, with the first rule each breaks.
SELECT image_id, split, reason
FROM (
    SELECT image_id, split,
        CASE
            WHEN pixels IS NULL THEN 'null_pixels'
            WHEN len(pixels) <> 784 THEN 'width'
            WHEN len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) > 0 THEN 'range'
        END AS reason
    FROM digit_images
)
WHERE reason IS NOT NULL
