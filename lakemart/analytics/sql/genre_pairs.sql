-- uses: lake_titles
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS genre_titles
    FROM (SELECT tconst, average_rating, unnest(list_distinct(genres)) AS genre FROM lake_titles)
)
SELECT
    a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count,
    count(*) * (SELECT count(DISTINCT tconst) FROM entries) / (a.genre_titles * b.genre_titles) AS lift,
    avg(a.average_rating) AS avg_rating
FROM entries a JOIN entries b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.genre_titles, b.genre_titles
