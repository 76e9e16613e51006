-- uses: clean_episodes
WITH used AS (
    SELECT
        parent_tconst, season_number, episode_number, count(*) AS uses,
        lag(episode_number, 1, 0) OVER (PARTITION BY parent_tconst, season_number ORDER BY episode_number) AS below
    FROM clean_episodes
    WHERE season_number >= 1 AND episode_number >= 1
    GROUP BY parent_tconst, season_number, episode_number
)
SELECT
    parent_tconst, season_number, 'repeat' AS kind,
    episode_number AS first_number, episode_number AS last_number, uses AS episode_count
FROM used WHERE uses > 1
UNION ALL
SELECT parent_tconst, season_number, 'gap', below + 1, episode_number - 1, 0 FROM used WHERE episode_number > below + 1
