-- Parsed train and use lines without their last cell.
WITH hdr AS (
    SELECT file_name, line AS header FROM load_lines WHERE line_no = 1
),
picked AS (
    SELECT l.line_id, l.file_name, l.line_no, l.line, ',' AS sep
    FROM load_lines l LEFT JOIN hdr USING (file_name)
    WHERE l.file_name LIKE '%.csv' AND (hdr.header IS NULL OR l.line <> hdr.header)
    UNION ALL
    SELECT line_id, file_name, line_no, line, chr(9) AS sep FROM load_lines WHERE file_name LIKE '%.txt'
),
cut AS (
    SELECT line_id, file_name, line_no,
        CASE WHEN sep = ',' THEN regexp_replace(line, '(,)+$', '') ELSE regexp_replace(line, '(\t)+$', '') END AS s,
        sep
    FROM picked
),
cells AS (
    SELECT line_id, file_name, line_no,
        list_transform(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, sep) END,
                       lambda c: regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
    FROM cut
),
parsed AS (
    SELECT line_id, file_name, line_no,
        CASE WHEN len(t) > 0 AND len(list_filter(t, lambda c: NOT (
                    regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    OR regexp_full_match(c, '[+-]?(NaN|Infinity)')))) = 0
             THEN list_transform(t, lambda c: CASE
                    WHEN regexp_full_match(c, '[+-]?NaN') THEN 'NaN'::DOUBLE
                    WHEN c IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
                    WHEN c = '-Infinity' THEN '-Infinity'::DOUBLE
                    ELSE c::DOUBLE END)
        END AS values
    FROM cells
)
SELECT line_id, values[1:greatest(len(values) - 1, 0)] AS features FROM parsed WHERE values IS NOT NULL AND (file_name LIKE '%/train/%' OR file_name LIKE '%/use/%')
