-- uses: lake_titles
SELECT
    title_type, start_year, count(*) AS title_count, count(average_rating) AS rated_count,
    avg(average_rating) AS avg_rating, max(moving) AS moving_avg_rating, max(so_far) AS titles_to_date
FROM (
    SELECT *, avg(average_rating) OVER (by_year RANGE 4 PRECEDING) AS moving, count(*) OVER by_year AS so_far
    FROM lake_titles
    WHERE start_year IS NOT NULL
    WINDOW by_year AS (PARTITION BY title_type ORDER BY start_year::BIGINT)
)
GROUP BY title_type, start_year
