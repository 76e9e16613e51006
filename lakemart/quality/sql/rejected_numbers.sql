-- uses: raw_cells
SELECT table_name, column_name, cell AS raw_value, count(*) AS row_count
FROM raw_cells
WHERE cell IS NOT NULL AND CASE
    WHEN column_name = 'averagerating' THEN NOT (
        regexp_full_match(cell, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
        AND coalesce(isfinite(try_cast(cell AS FLOAT)), false)
    )
    WHEN column_name IN ('startyear', 'endyear', 'runtimeminutes', 'numvotes', 'seasonnumber', 'episodenumber')
    THEN try_cast(regexp_extract(cell, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) IS NULL
END
GROUP BY ALL
