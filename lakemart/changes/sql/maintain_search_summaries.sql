-- uses: retitled_editions
WITH stages (stage_no, edition) AS (VALUES (1, 'dump'), (2, 'merged'), (3, 'merged'), (3, 'delivery')),
searches (genre, min_rating, min_votes) AS (VALUES ('Drama', 7, 100), ('Western', 6, 1000), ('Thriller', 8, 100000)),
tested AS (
    SELECT
        stage_no, genre, title_type, decade, num_votes, list_contains(genres, genre) AS listed,
        average_rating >= min_rating AS liked, num_votes >= min_votes AS known
    FROM stages
    CROSS JOIN searches
    LEFT JOIN retitled_editions USING (edition)
),
by_partition AS (
    SELECT
        stage_no, genre, title_type, decade,
        count(*) FILTER (listed AND liked AND known) AS matches,
        sum(num_votes) FILTER (listed AND liked AND known) AS votes,
        bool_or(listed) AND bool_or(liked) AND bool_or(known) AS promising
    FROM tested
    GROUP BY ALL
)
SELECT
    stage_no, genre, sum(matches)::BIGINT AS match_count, coalesce(sum(votes), 0)::BIGINT AS total_votes,
    count(title_type) AS partition_count, count(*) FILTER (promising) AS partitions_read
FROM by_partition
GROUP BY stage_no, genre
