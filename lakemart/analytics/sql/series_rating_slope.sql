-- uses: clean_episodes, clean_ratings
SELECT
    parent_tconst, count(*) AS rated_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT
        parent_tconst, average_rating::DOUBLE AS y,
        row_number() OVER (PARTITION BY parent_tconst ORDER BY season_number, episode_number, episode_tconst) AS x
    FROM clean_episodes JOIN clean_ratings ON tconst = episode_tconst
    WHERE season_number IS NOT NULL AND episode_number IS NOT NULL AND average_rating IS NOT NULL
)
GROUP BY parent_tconst
HAVING count(*) >= 10
