-- uses: serving_titles
SELECT title_type, decade, round(avg(average_rating), 2) AS avg_rating, count(average_rating) AS title_count
FROM serving_titles
WHERE decade > 0
GROUP BY ALL
HAVING title_count > 0
