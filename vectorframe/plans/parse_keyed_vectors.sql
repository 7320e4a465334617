-- Station profile lines as a name (as written) and a vector of numbers.
WITH prof AS (
    SELECT line_id, line FROM load_lines WHERE file_name LIKE '%/profiles/%'
),
cells AS (
    SELECT line_id, string_split(line, chr(9))[1] AS name,
        list_transform(
            CASE WHEN regexp_replace(line, '(\t)+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, '(\t)+$', ''), chr(9)) END,
            lambda c: regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS all_cells
    FROM prof
),
rest AS (
    SELECT line_id, name, CASE WHEN len(all_cells) > 1 THEN all_cells[2:len(all_cells)] ELSE []::VARCHAR[] END AS t
    FROM cells
)
SELECT line_id, name,
    CASE WHEN len(t) > 0 AND len(list_filter(t, lambda c: NOT (
                regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(c, '[+-]?(NaN|Infinity)')))) = 0
         THEN list_transform(t, lambda c: CASE
                WHEN regexp_full_match(c, '[+-]?NaN') THEN 'NaN'::DOUBLE
                WHEN c IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
                WHEN c = '-Infinity' THEN '-Infinity'::DOUBLE
                ELSE c::DOUBLE END)
    END AS values
FROM rest
