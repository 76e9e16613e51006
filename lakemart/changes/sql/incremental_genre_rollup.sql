-- uses: title_rows, rating_rows
-- The rollup made afresh for every month, from the dump and all changes received by its end.
WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS batch_month
    FROM (SELECT received_at FROM title_updates UNION ALL SELECT received_at FROM rating_updates)
),
titles AS (
    SELECT * FROM months, title_rows
    WHERE origin = 'dump' OR epoch_us(received_at) < epoch_us(batch_month + INTERVAL 1 MONTH)
    QUALIFY 1 = row_number() OVER (PARTITION BY batch_month, tconst ORDER BY changed_at DESC, update_id DESC)
),
ratings AS (
    SELECT * FROM months, rating_rows
    WHERE origin = 'dump' OR epoch_us(received_at) < epoch_us(batch_month + INTERVAL 1 MONTH)
    QUALIFY 1 = row_number() OVER (PARTITION BY batch_month, tconst ORDER BY changed_at DESC, update_id DESC)
)
SELECT
    batch_month, genre, decade, count(*) AS title_count, avg(average_rating)::FLOAT AS avg_rating,
    coalesce(sum(num_votes), 0)::BIGINT AS total_votes
FROM (
    SELECT batch_month, unnest(genres) AS genre, coalesce(decade, 0) AS decade, average_rating, num_votes
    FROM titles JOIN ratings USING (batch_month, tconst)
    WHERE NOT removed AND average_rating IS NOT NULL
)
WHERE decade BETWEEN 0 AND 65535
GROUP BY batch_month, genre, decade
