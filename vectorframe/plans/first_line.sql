-- Line 1 of every landed file.
SELECT file_name, line FROM load_lines WHERE line_no = 1
