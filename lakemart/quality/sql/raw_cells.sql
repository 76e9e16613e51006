-- uses: raw_titles, raw_ratings, raw_episodes
SELECT 'title_basics' AS table_name, * FROM raw_titles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'title_ratings', * FROM raw_ratings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'title_episodes', * FROM raw_episodes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
