-- uses: title_states
WITH states AS (
    SELECT
        tconst, changed_at,
        CASE WHEN NOT removed THEN struct_pack(title_type, primary_title, start_year, runtime_minutes, genres) END AS s
    FROM title_states
),
turns AS (
    SELECT * FROM states QUALIFY s IS DISTINCT FROM lag(s) OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST)
),
spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT
    tconst, (row_number() OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST))::INTEGER AS version_no,
    s.*, changed_at AS valid_from, valid_to
FROM spans
WHERE s IS NOT NULL
