-- uses: clean_titles
SELECT
    coalesce(o.tconst, n.tconst) AS tconst,
    CASE WHEN o.tconst IS NULL THEN 'added' WHEN n.tconst IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    list_where(
        [
            'title_type', 'primary_title', 'original_title', 'is_adult', 'start_year', 'end_year',
            'runtime_minutes', 'genres', 'decade'
        ],
        [
            differs AND o.tconst IS NOT NULL AND n.tconst IS NOT NULL
            FOR differs IN [
                o.title_type IS DISTINCT FROM n.title_type, o.primary_title IS DISTINCT FROM n.primary_title,
                o.original_title IS DISTINCT FROM n.original_title, o.is_adult IS DISTINCT FROM n.is_adult,
                o.start_year IS DISTINCT FROM n.start_year, o.end_year IS DISTINCT FROM n.end_year,
                o.runtime_minutes IS DISTINCT FROM n.runtime_minutes, o.genres IS DISTINCT FROM n.genres,
                o.decade IS DISTINCT FROM n.decade
            ]
        ]
    ) AS changed_columns,
    o.primary_title AS old_title,
    n.primary_title AS new_title
FROM clean_titles o
FULL JOIN (SELECT * EXCLUDE (edition) FROM title_editions WHERE edition = 'merged') n ON n.tconst = o.tconst
WHERE o IS DISTINCT FROM n
