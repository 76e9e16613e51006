-- uses: lake_titles, serving_titles
SELECT
    title_type, decade,
    count(*) FILTER (in_lake) AS lake_count,
    count(*) FILTER (NOT in_lake) AS serving_count,
    avg(average_rating) FILTER (in_lake) AS lake_avg_rating,
    avg(average_rating) FILTER (NOT in_lake) AS serving_avg_rating,
    lake_count = serving_count AND coalesce(
        abs(lake_avg_rating - serving_avg_rating) <= 0.000001, lake_avg_rating IS NOT DISTINCT FROM serving_avg_rating
    ) AS agrees
FROM (
    SELECT false AS in_lake, title_type, decade, average_rating FROM serving_titles
    UNION ALL
    SELECT true, coalesce(title_type, 'unknown'), coalesce(decade, 0), average_rating FROM lake_titles
)
GROUP BY title_type, decade
