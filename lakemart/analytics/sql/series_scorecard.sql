-- uses: lake_episodes, clean_ratings
SELECT s.*, r.average_rating AS series_rating
FROM (
    SELECT
        parent_tconst, series_title, count(*) AS episode_count, count(DISTINCT season_number) AS season_count,
        count(average_rating) AS rated_count, avg(average_rating) AS avg_rating,
        sum(average_rating::DOUBLE * num_votes) FILTER (num_votes > 0)
            / sum(num_votes) FILTER (num_votes > 0 AND average_rating IS NOT NULL) AS weighted_rating,
        first(episode_tconst ORDER BY average_rating DESC, num_votes DESC, episode_tconst)
            FILTER (average_rating IS NOT NULL) AS best_episode,
        first(episode_tconst ORDER BY average_rating, num_votes DESC, episode_tconst)
            FILTER (average_rating IS NOT NULL) AS worst_episode
    FROM lake_episodes
    GROUP BY parent_tconst, series_title
) s
LEFT JOIN clean_ratings r ON r.tconst = s.parent_tconst
