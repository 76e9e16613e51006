-- uses: raw_titles, raw_ratings, raw_episodes
SELECT
    table_name, tconst, copies, len(different) AS variants,
    list_filter(names, lambda name, place: len(list_distinct([coalesce(v[place], '') FOR v IN different])) > 1)
        AS differing_columns
FROM (
    SELECT table_name, names, tconst, count(*) AS copies, list(DISTINCT fields) AS different
    FROM (
        SELECT
            'title_basics' AS table_name, tconst, [*COLUMNS(* EXCLUDE (tconst))] AS fields,
            ['titletype', 'primarytitle', 'originaltitle', 'isadult', 'startyear', 'endyear', 'runtimeminutes', 'genres']
                AS names
        FROM raw_titles
        UNION ALL
        SELECT 'title_ratings', tconst, [averagerating, numvotes], ['averagerating', 'numvotes'] FROM raw_ratings
        UNION ALL
        SELECT
            'title_episodes', tconst, [parenttconst, seasonnumber, episodenumber],
            ['parenttconst', 'seasonnumber', 'episodenumber']
        FROM raw_episodes
    )
    GROUP BY ALL
)
WHERE copies > 1
