-- uses: title_editions, rating_editions
SELECT t.*, r.average_rating, r.num_votes, r.average_rating IS NOT NULL AS has_rating
FROM title_editions t
LEFT JOIN rating_editions r USING (edition, tconst)
