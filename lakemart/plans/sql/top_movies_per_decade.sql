-- uses: serving_titles
SELECT decade, tconst, primary_title, average_rating, num_votes
FROM serving_titles
WHERE title_type = 'movie' AND num_votes >= 1000
QUALIFY row_number() OVER (PARTITION BY decade ORDER BY average_rating DESC NULLS LAST, num_votes DESC, tconst) <= 10
