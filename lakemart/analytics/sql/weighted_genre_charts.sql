-- uses: lake_titles
SELECT
    genre, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, tconst))::INTEGER AS chart_rank,
    tconst, primary_title, average_rating, num_votes, score
FROM (
    SELECT *, (num_votes * average_rating::DOUBLE + 1000 * avg(average_rating) OVER ()) / (num_votes + 1e3) AS score
    FROM lake_titles
    WHERE title_type = 'movie' AND has_rating AND num_votes > 0
), unnest(list_distinct(genres)) entries (genre)
QUALIFY chart_rank <= 10
