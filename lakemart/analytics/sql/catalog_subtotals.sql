-- uses: serving_titles
SELECT
    title_type, decade, is_adult, count(*) AS title_count, count(*) FILTER (has_rating = 1) AS rated_count,
    count(DISTINCT primary_title) AS name_count, avg(average_rating) AS avg_rating,
    coalesce(sum(num_votes), 0)::BIGINT AS total_votes
FROM serving_titles
GROUP BY CUBE (title_type, decade, is_adult)
HAVING count(*) > 0
