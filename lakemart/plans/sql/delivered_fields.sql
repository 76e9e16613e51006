SELECT dataset, file_name, [nullif(nullif(field, ''), '\N') FOR field IN string_split(line, chr(9))] AS f
FROM dump_lines
WHERE line_no > 1 AND trim(line, ' ' || chr(9)) <> ''
