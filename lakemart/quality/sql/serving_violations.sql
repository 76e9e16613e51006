-- uses: lake_titles, lake_episodes
SELECT table_name, tconst, column_name, 'range' AS problem, bad_value
FROM (
    SELECT 'titles' AS table_name, tconst, column_name, bad_value
    FROM lake_titles UNPIVOT (bad_value FOR column_name IN (start_year, end_year, decade, runtime_minutes, num_votes))
    UNION ALL
    SELECT 'episodes', episode_tconst, column_name, bad_value
    FROM lake_episodes
    UNPIVOT (bad_value FOR column_name IN (series_start_year, decade, season_number, episode_number, num_votes))
)
WHERE bad_value < 0 OR (bad_value > 65535 AND (column_name LIKE '%year' OR column_name = 'decade'))
UNION ALL SELECT 'titles', tconst, 'title_type', 'null', NULL FROM lake_titles WHERE title_type IS NULL
UNION ALL SELECT 'titles', tconst, 'original_title', 'null', NULL FROM lake_titles WHERE original_title IS NULL
UNION ALL SELECT 'titles', tconst, 'is_adult', 'null', NULL FROM lake_titles WHERE is_adult IS NULL
UNION ALL SELECT 'episodes', NULL, 'episode_tconst', 'null', NULL FROM lake_episodes WHERE episode_tconst IS NULL
