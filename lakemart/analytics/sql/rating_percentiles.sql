-- uses: lake_titles
SELECT
    tconst, title_type, decade, average_rating,
    count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY average_rating DESC) AS rating_rank,
    cume_dist() OVER (peers ORDER BY average_rating) AS share_at_or_below,
    median(average_rating::DOUBLE) OVER peers AS peer_median
FROM lake_titles
WHERE has_rating
WINDOW peers AS (PARTITION BY title_type, decade)
