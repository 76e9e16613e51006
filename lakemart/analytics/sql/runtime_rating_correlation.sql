-- uses: lake_titles
SELECT
    genre, count(*) AS movie_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS linear_correlation,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS rank_correlation
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY genre ORDER BY x) + (count(*) OVER (PARTITION BY genre, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY genre ORDER BY y) + (count(*) OVER (PARTITION BY genre, y) - 1) / 2 AS y_rank
    FROM (
        SELECT unnest(list_distinct(genres)) AS genre, runtime_minutes::DOUBLE AS x, average_rating::DOUBLE AS y
        FROM lake_titles
        WHERE title_type = 'movie' AND has_rating AND runtime_minutes IS NOT NULL
    )
)
GROUP BY genre
