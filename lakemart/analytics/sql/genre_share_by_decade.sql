-- uses: clean_titles
WITH totals AS (SELECT decade, count(*) AS titles FROM clean_titles GROUP BY decade),
counts AS (
    SELECT decade, genre, count(*) AS title_count
    FROM (SELECT decade, unnest(list_distinct(genres)) AS genre FROM clean_titles)
    GROUP BY ALL
)
SELECT
    c.*, c.title_count / t.titles AS title_share,
    (rank() OVER (PARTITION BY c.decade ORDER BY c.title_count DESC))::INTEGER AS genre_rank,
    coalesce(c_before.title_count, 0) / t_before.titles AS previous_share
FROM counts c
JOIN totals t ON t.decade = c.decade
LEFT JOIN totals t_before ON t_before.decade = c.decade::BIGINT - 10
LEFT JOIN counts c_before ON c_before.decade = c.decade::BIGINT - 10 AND c_before.genre = c.genre
