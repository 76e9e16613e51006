-- uses: genre_rollup
SELECT genre, sum(title_count)::BIGINT AS titles, round(avg(avg_rating), 2) AS avg_rating
FROM genre_rollup
GROUP BY genre
QUALIFY row_number() OVER (ORDER BY titles DESC, genre) <= 20
