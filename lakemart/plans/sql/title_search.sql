-- uses: serving_titles
SELECT tconst, title_type, decade, primary_title, genres, average_rating, num_votes
FROM serving_titles
WHERE list_contains(genres, 'Drama') AND average_rating >= 7 AND num_votes >= 100
