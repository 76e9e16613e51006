-- uses: clean_titles
-- All true pairs, found by counting shared trigrams.
WITH movies AS (
    SELECT tconst, start_year, list_distinct([plain[i:i + 2] FOR i IN range(1, length(plain) - 1)]) AS trigrams
    FROM (
        SELECT *, regexp_replace(lower(primary_title), '[^\p{L}\p{Nd}]', '', 'g') AS plain
        FROM clean_titles WHERE title_type = 'movie'
    )
),
entries AS (SELECT tconst, start_year, len(trigrams) AS size, unnest(trigrams) AS trigram FROM movies)
SELECT a.tconst AS tconst_a, b.tconst AS tconst_b, start_year, count(*) / (a.size + b.size - count(*)) AS similarity
FROM entries a JOIN entries b USING (start_year, trigram)
WHERE a.tconst < b.tconst
GROUP BY a.tconst, b.tconst, start_year, a.size, b.size
HAVING similarity >= 0.7
