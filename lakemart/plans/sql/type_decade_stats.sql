-- uses: lake_titles
SELECT title_type, decade, avg(average_rating) AS avg_rating, count(*) AS title_count
FROM lake_titles
WHERE has_rating
GROUP BY title_type, decade
