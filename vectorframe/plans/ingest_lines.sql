-- Valid data lines of train, use (comma, header dropped) and archive (tab) files as typed rows.
WITH hdr AS (
    SELECT file_name, line AS header FROM load_lines WHERE line_no = 1
),
picked AS (
    SELECT l.line_id, l.file_name, l.line,
        CASE WHEN l.file_name LIKE '%/train/%' THEN 'train' ELSE 'use' END AS split, ',' AS sep
    FROM load_lines l LEFT JOIN hdr USING (file_name)
    WHERE (l.file_name LIKE '%/train/%' OR l.file_name LIKE '%/use/%')
      AND (hdr.header IS NULL OR l.line <> hdr.header)
    UNION ALL
    SELECT line_id, file_name, line, 'archive' AS split, chr(9) AS sep
    FROM load_lines
    WHERE file_name LIKE '%/archive/%' AND NOT (file_name LIKE '%/train/%' OR file_name LIKE '%/use/%')
),
cut AS (
    SELECT line_id, file_name, split, sep,
        CASE WHEN sep = ',' THEN regexp_replace(line, '(,)+$', '') ELSE regexp_replace(line, '(\t)+$', '') END AS s
    FROM picked
),
cells AS (
    SELECT line_id, file_name, split,
        list_transform(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, sep) END,
                       lambda c: regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
    FROM cut
),
parsed AS (
    SELECT line_id, file_name, split,
        CASE WHEN len(t) > 0 AND len(list_filter(t, lambda c: NOT (
                    regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    OR regexp_full_match(c, '[+-]?(NaN|Infinity)')))) = 0
             THEN list_transform(t, lambda c: CASE
                    WHEN regexp_full_match(c, '[+-]?NaN') THEN 'NaN'::DOUBLE
                    WHEN c IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
                    WHEN c = '-Infinity' THEN '-Infinity'::DOUBLE
                    ELSE c::DOUBLE END)
        END AS v
    FROM cells
)
SELECT line_id, file_name, split, v[1:11] AS features, v[12:12] AS targets
FROM parsed
WHERE v IS NOT NULL AND len(v) = 12
