-- Rows, null vectors and the range of vector widths per split.
SELECT split,
    count(*)::BIGINT AS n_rows,
    count(*) FILTER (WHERE features IS NULL)::BIGINT AS n_null,
    min(len(features))::INTEGER AS min_width,
    max(len(features))::INTEGER AS max_width
FROM load_days
GROUP BY split
