-- uses: lake_titles, delivered_titles
SELECT *
FROM (
    SELECT
        coalesce(o.tconst, n.tconst) AS tconst,
        CASE
            WHEN o.tconst IS NULL THEN 'added'
            WHEN n.tconst IS NULL THEN CASE WHEN replaced THEN 'lost' END
            WHEN replaced IS NULL THEN 'doubled'
            WHEN o IS DISTINCT FROM n THEN 'changed'
        END AS effect,
        o.title_type AS old_title_type, o.decade AS old_decade, n.title_type AS new_title_type, n.decade AS new_decade
    FROM lake_titles o
    FULL JOIN delivered_titles n ON n.tconst = o.tconst
    LEFT JOIN (SELECT DISTINCT title_type, decade, true AS replaced FROM delivered_titles) p
        ON p.title_type IS NOT DISTINCT FROM o.title_type AND p.decade IS NOT DISTINCT FROM o.decade
)
WHERE effect IS NOT NULL
