-- uses: serving_episodes
SELECT
    decade, season_number, count(DISTINCT parent_tconst) AS series_count, count(*) AS episode_count,
    avg(average_rating) AS avg_rating,
    count(DISTINCT parent_tconst) FILTER (last_season > season_number) AS renewed_count,
    renewed_count / series_count AS renewed_share
FROM (SELECT *, max(season_number) OVER (PARTITION BY parent_tconst) AS last_season FROM serving_episodes)
WHERE season_number >= 1
GROUP BY decade, season_number
