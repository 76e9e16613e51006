-- uses: lake_episodes
WITH seasons AS (
    SELECT
        parent_tconst, season_number, series_title, count(*) AS episode_count,
        count(average_rating) AS rated_count, avg(average_rating) AS avg_rating
    FROM lake_episodes WHERE season_number IS NOT NULL GROUP BY ALL
)
SELECT s.*, p.season_number AS previous_season, s.avg_rating - p.avg_rating AS rating_change
FROM seasons s
ASOF LEFT JOIN (SELECT * FROM seasons WHERE rated_count > 0) p
    ON p.parent_tconst = s.parent_tconst AND p.season_number < s.season_number
