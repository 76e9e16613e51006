-- uses: serving_title_editions, upsert_titles
SELECT edition, tconst, title_type, decade, genres, average_rating, num_votes
FROM serving_title_editions
WHERE edition <> 'merged'
UNION ALL
SELECT 'merged', tconst, coalesce(title_type, 'unknown'), coalesce(decade, 0), genres, average_rating, num_votes
FROM upsert_titles
WHERE coalesce(decade, 0) BETWEEN 0 AND 65535
