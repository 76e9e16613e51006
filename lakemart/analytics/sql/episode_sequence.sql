-- uses: clean_episodes, clean_ratings
SELECT
    episode_tconst, parent_tconst, row_number() OVER viewing AS sequence_no,
    lag(episode_tconst) OVER viewing AS previous_episode, lead(episode_tconst) OVER viewing AS next_episode,
    avg(average_rating) OVER (viewing ROWS 4 PRECEDING) AS rolling_rating
FROM clean_episodes LEFT JOIN clean_ratings ON tconst = episode_tconst
WHERE episode_tconst IS NOT NULL
WINDOW viewing AS (
    PARTITION BY parent_tconst ORDER BY season_number NULLS LAST, episode_number NULLS LAST, episode_tconst
)
