SELECT
    feed, make_timestamp(changed)::DATE AS change_date,
    sum(copies)::BIGINT AS delivered_rows,
    count(*) AS change_count,
    count(*) FILTER (received - changed > 3600e6) AS late_count,
    count(*) FILTER (tconst NOT IN ('', '\N') AND first_later_arrival < received) AS overtaken_count,
    max(received - changed) / 1e6 AS max_delay_seconds
FROM (
    SELECT
        *,
        min(received) OVER (
            PARTITION BY feed, tconst ORDER BY changed RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS first_later_arrival
    FROM (
        SELECT feed, update_id, tconst, epoch_us(changed_at) AS changed, epoch_us(received_at) AS received, count(*) AS copies
        FROM (
            SELECT 'title_updates' AS feed, * FROM title_updates
            UNION ALL BY NAME SELECT 'episode_updates' AS feed, * FROM episode_updates
            UNION ALL BY NAME SELECT 'rating_updates' AS feed, * FROM rating_updates
        )
        GROUP BY ALL
    )
)
GROUP BY ALL
