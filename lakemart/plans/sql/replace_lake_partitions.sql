-- uses: lake_titles, delivered_titles
SELECT * FROM delivered_titles
UNION ALL
SELECT *
FROM lake_titles l
WHERE NOT EXISTS (
    SELECT 1 FROM delivered_titles d
    WHERE d.title_type IS NOT DISTINCT FROM l.title_type AND d.decade IS NOT DISTINCT FROM l.decade
)
