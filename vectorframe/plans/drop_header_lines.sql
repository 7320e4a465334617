-- Lines of CSV files other than those equal to the file's line 1.
WITH hdr AS (SELECT file_name, line AS header FROM load_lines WHERE line_no = 1)
SELECT l.line_id, l.file_name, l.line
FROM load_lines l LEFT JOIN hdr USING (file_name)
WHERE l.file_name LIKE '%.csv' AND (hdr.header IS NULL OR l.line <> hdr.header)
