-- uses: raw_titles, delivered_fields
-- Typed titles by origin: the surviving copies of the dump and of the later delivery, and every change.
SELECT
    origin, update_id, changed_at, received_at,
    coalesce(deleted, false) OR primarytitle IS NULL AS removed,
    tconst,
    titletype AS title_type,
    primarytitle AS primary_title,
    originaltitle AS original_title,
    isadult = '1' AS is_adult,
    try_cast(regexp_extract(startyear, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS start_year,
    try_cast(regexp_extract(endyear, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS end_year,
    try_cast(regexp_extract(runtimeminutes, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS runtime_minutes,
    coalesce(string_split(genres, ','), []) AS genres,
    try_cast(floor(start_year / 10) * 10 AS INTEGER) AS decade
FROM (
    SELECT *
    FROM (
        SELECT 'dump' AS origin, * FROM raw_titles
        UNION ALL
        SELECT 'delivery', f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9]
        FROM delivered_fields WHERE dataset = 'basics'
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY origin, tconst
        ORDER BY primarytitle DESC, titletype DESC, originaltitle DESC, isadult DESC,
            startyear DESC, endyear DESC, runtimeminutes DESC, genres DESC
    )
    UNION ALL BY NAME
    SELECT DISTINCT
        'feed' AS origin, update_id, deleted, changed_at, received_at,
        nullif(nullif(COLUMNS(* EXCLUDE (update_id, deleted, changed_at, received_at)), ''), '\N')
    FROM title_updates
)
WHERE tconst IS NOT NULL
