-- uses: raw_cells
SELECT
    table_name, column_name,
    coalesce(sum(times), 0)::BIGINT AS row_count,
    coalesce(sum(times) FILTER (cell IS NULL), 0)::BIGINT AS missing_count,
    count(cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY times DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(times) FILTER (cell IS NOT NULL), 0) AS top_count
FROM information_schema.columns
LEFT JOIN (SELECT *, count(*) AS times FROM raw_cells GROUP BY ALL) USING (table_name, column_name)
WHERE table_name IN ('title_basics', 'title_ratings', 'title_episodes')
GROUP BY table_name, column_name
