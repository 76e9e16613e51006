-- uses: serving_episodes
SELECT
    decade, count(*) AS row_count, count(DISTINCT episode_tconst) AS episode_count,
    count(DISTINCT parent_tconst) AS series_count, count(average_rating) AS rated_count,
    coalesce(sum(num_votes), 0)::BIGINT AS total_votes
FROM serving_episodes
GROUP BY decade
