-- uses: serving_titles
SELECT
    tconst, generate_subscripts(genres, 1)::INTEGER AS genre_position, unnest(genres) AS genre,
    title_type, decade, average_rating, num_votes
FROM serving_titles
