-- uses: wide_episode_editions
SELECT *
FROM (
    SELECT * REPLACE (
        coalesce(season_number, 0) AS season_number,
        coalesce(episode_number, 0) AS episode_number,
        coalesce(decade, 0) AS decade
    )
    FROM wide_episode_editions
)
WHERE season_number >= 0 AND episode_number >= 0 AND decade BETWEEN 0 AND 65535
