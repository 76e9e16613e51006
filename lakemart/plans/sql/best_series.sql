-- uses: serving_episodes
SELECT
    series_title,
    count(average_rating) AS episode_count,
    round(avg(average_rating), 2) AS avg_episode_rating,
    (sum(num_votes) FILTER (average_rating IS NOT NULL))::BIGINT AS total_votes
FROM serving_episodes
GROUP BY series_title
HAVING count(average_rating) >= 10
QUALIFY row_number() OVER (ORDER BY avg_episode_rating DESC, total_votes DESC NULLS LAST, series_title NULLS LAST) <= 20
