-- Invalid concrete lines with the reason.
SELECT c.line_id, c.file_name,
       CASE WHEN len(string_split(c.line, ',')) < 9 THEN 'short_line' ELSE 'bad_number' END AS reason
FROM concrete_lines c
WHERE c.line_id NOT IN (SELECT line_id FROM {{concrete_parsed}} p)
