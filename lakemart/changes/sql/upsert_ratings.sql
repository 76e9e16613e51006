-- uses: clean_titles, rating_editions
SELECT
    t.tconst, title_type, decade, average_rating, num_votes, average_rating IS NOT NULL AS has_rating,
    changed_at AS rated_at
FROM clean_titles t
LEFT JOIN rating_editions r ON r.edition = 'merged' AND r.tconst = t.tconst
