-- uses: lake_episodes
SELECT
    episode_tconst, parent_tconst, episode_title, average_rating, series_mean, series_stddev,
    (average_rating - series_mean) / series_stddev AS z_score
FROM lake_episodes
JOIN (
    SELECT parent_tconst, avg(average_rating) AS series_mean, stddev_pop(average_rating) AS series_stddev
    FROM lake_episodes
    GROUP BY parent_tconst
    HAVING count(average_rating) >= 10 AND count(DISTINCT average_rating) > 1
) USING (parent_tconst)
WHERE abs(z_score) >= 2.5
