-- uses: raw_cells, clean_titles, clean_ratings, clean_episodes
SELECT
    table_name,
    count(id) AS raw_rows,
    count(id) - count(DISTINCT id) AS repeat_rows,
    count(DISTINCT id) - kept_rows AS filtered_rows,
    kept_rows
FROM (
    SELECT 'title_basics' AS table_name, count(*) AS kept_rows FROM clean_titles
    UNION ALL SELECT 'title_ratings', count(*) FROM clean_ratings
    UNION ALL SELECT 'title_episodes', count(*) FROM clean_episodes
)
LEFT JOIN (SELECT table_name, coalesce(cell, '') AS id FROM raw_cells WHERE column_name = 'tconst') USING (table_name)
GROUP BY table_name, kept_rows
