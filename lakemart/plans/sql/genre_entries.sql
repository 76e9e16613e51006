-- uses: serving_title_editions
SELECT edition, unnest(genres) AS genre, decade, average_rating, num_votes
FROM serving_title_editions
WHERE has_rating = 1
