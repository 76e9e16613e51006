-- uses: genre_entries
SELECT
    genre, decade, count(*) AS title_count, avg(average_rating)::FLOAT AS avg_rating,
    coalesce(sum(num_votes), 0)::BIGINT AS total_votes
FROM genre_entries
WHERE edition IN ('dump', 'delivery')
GROUP BY genre, decade
