-- uses: serving_titles
SELECT runtime_bucket, round(avg(average_rating), 2) AS avg_rating, count(*) AS title_count
FROM serving_titles
JOIN (
    VALUES
        ('<60m', -2147483648, 59), ('60-90m', 60, 89), ('90-120m', 90, 119),
        ('120-180m', 120, 179), ('180m+', 180, 2147483647)
) ranges (runtime_bucket, shortest, longest) ON runtime_minutes BETWEEN shortest AND longest
WHERE title_type = 'movie' AND average_rating IS NOT NULL
GROUP BY ALL
