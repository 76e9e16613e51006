-- uses: lake_episodes, lake_titles, serving_titles, serving_episodes, genre_rollup
SELECT
    'titles' AS table_name, count(*) AS row_count, count(*) FILTER (decade = 0) AS unknown_decade_count,
    coalesce(sum(num_votes), 0)::BIGINT AS total_votes, (SELECT count(*) FROM lake_titles) - count(*) AS refused_count
FROM serving_titles
UNION ALL
SELECT
    'episodes', count(*), count(*) FILTER (decade = 0),
    coalesce(sum(num_votes), 0)::BIGINT, (SELECT count(*) FROM lake_episodes) - count(*)
FROM serving_episodes
UNION ALL
SELECT 'genre_decade_stats', count(*), count(*) FILTER (decade = 0), coalesce(sum(total_votes), 0)::BIGINT, 0
FROM genre_rollup
