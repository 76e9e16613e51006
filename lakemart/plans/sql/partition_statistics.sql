-- uses: serving_titles
SELECT
    title_type, decade, count(*) AS row_count, count(*) / (SELECT count(*) FROM serving_titles) AS row_share,
    min(average_rating) AS min_rating, max(average_rating) AS max_rating,
    min(num_votes) AS min_votes, max(num_votes) AS max_votes,
    list_sort(list_distinct(flatten(list(genres)))) AS genres
FROM serving_titles
GROUP BY title_type, decade
