-- uses: rating_feed, clean_ratings
SELECT
    month_start, tconst, average_rating, num_votes,
    count(*) FILTER (utc >= month_start) OVER (PARTITION BY month_start, tconst) AS change_count
FROM (SELECT DISTINCT date_trunc('month', utc)::DATE AS month_start FROM rating_feed),
    (SELECT * FROM rating_feed UNION ALL BY NAME SELECT * FROM clean_ratings WHERE tconst IS NOT NULL)
WHERE utc IS NULL OR utc < month_start + INTERVAL 1 MONTH
QUALIFY 1 = row_number() OVER (PARTITION BY month_start, tconst ORDER BY utc DESC, update_id DESC)
