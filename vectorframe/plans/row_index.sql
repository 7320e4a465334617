-- Position of every line in (file_name, line_no) order, from 0.
SELECT line_id, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS idx FROM load_lines
