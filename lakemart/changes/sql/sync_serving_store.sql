-- uses: retitled_editions, serving_episode_editions
WITH loads (load_no, edition) AS (
    VALUES (1, 'dump'), (2, 'dump'), (2, 'delivery'), (3, 'merged'), (3, 'delivery'), (4, 'merged')
),
titles AS (SELECT * FROM loads JOIN retitled_editions USING (edition)),
stored (load_no, table_name, id, votes) AS (
    SELECT load_no, 'titles', tconst, num_votes FROM titles
    UNION ALL
    SELECT load_no, 'episodes', episode_tconst, num_votes FROM loads JOIN serving_episode_editions USING (edition)
    UNION ALL
    SELECT load_no, 'genre_decade_stats', genre, sum(num_votes)
    FROM (SELECT load_no, unnest(genres) AS genre, decade, num_votes FROM titles WHERE average_rating IS NOT NULL)
    GROUP BY load_no, genre, decade
)
SELECT
    load_no, table_name, count(stored.load_no) AS row_count, count(DISTINCT id) AS id_count,
    coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM (SELECT DISTINCT load_no, unnest(['titles', 'episodes', 'genre_decade_stats']) AS table_name FROM loads)
LEFT JOIN stored USING (load_no, table_name)
GROUP BY load_no, table_name
