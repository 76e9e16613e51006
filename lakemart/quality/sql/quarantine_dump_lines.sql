SELECT line_id, file_name, line_no, reason, len(f)::INTEGER AS field_count, line
FROM (
    SELECT
        *,
        CASE
            WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN len(f) < width THEN 'too_few_fields'
            WHEN len(f) > width THEN 'too_many_fields'
            WHEN f[1] IS NULL THEN 'missing_id'
            WHEN dataset = 'basics' AND f[3] IS NULL THEN 'missing_title'
            WHEN dataset = 'episodes' AND f[2] IS NULL THEN 'missing_parent'
            WHEN list_bool_or([
                f[place] IS NOT NULL
                AND try_cast(regexp_extract(f[place], '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) IS NULL
                FOR place IN whole_places
            ]) THEN 'bad_number'
            WHEN dataset = 'ratings' AND f[2] IS NOT NULL AND NOT (
                regexp_full_match(f[2], '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
                AND coalesce(isfinite(try_cast(f[2] AS FLOAT)), false)
            ) THEN 'bad_number'
        END AS reason
    FROM (SELECT *, [nullif(nullif(field, ''), '\N') FOR field IN string_split(line, chr(9))] AS f FROM dump_lines)
    JOIN (
        VALUES ('basics', 9, [6, 7, 8]), ('ratings', 3, [3]), ('episodes', 4, [3, 4])
    ) shapes (dataset, width, whole_places) USING (dataset)
    WHERE line_no > 1
)
WHERE reason IS NOT NULL
