-- uses: rating_rows
SELECT tconst, average_rating, num_votes FROM rating_rows WHERE origin = 'dump'
