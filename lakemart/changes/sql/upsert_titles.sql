-- uses: title_editions, clean_ratings
SELECT t.* EXCLUDE (edition), average_rating, num_votes, average_rating IS NOT NULL AS has_rating
FROM title_editions t
LEFT JOIN clean_ratings USING (tconst)
WHERE edition = 'merged'
