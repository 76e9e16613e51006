-- uses: serving_episodes
SELECT season_number, round(avg(average_rating), 2) AS avg_rating, count(*) AS episode_count
FROM serving_episodes
WHERE parent_tconst = 'tc0000007'
GROUP BY ALL
