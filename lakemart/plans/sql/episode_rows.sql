-- uses: raw_episodes, delivered_fields
-- Typed episodes by origin: the surviving copies of the dump and of the later delivery, and every change.
SELECT
    origin, update_id, changed_at, received_at,
    coalesce(deleted, false) OR coalesce(parenttconst, '') IN ('', '\N') AS removed,
    tconst AS episode_tconst,
    parenttconst AS parent_tconst,
    try_cast(regexp_extract(seasonnumber, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS season_number,
    try_cast(regexp_extract(episodenumber, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS episode_number
FROM (
    SELECT *
    FROM (
        SELECT 'dump' AS origin, * FROM raw_episodes
        UNION ALL
        SELECT 'delivery', f[1], f[2], f[3], f[4] FROM delivered_fields WHERE dataset = 'episodes'
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY origin, tconst ORDER BY parenttconst DESC, seasonnumber DESC, episodenumber DESC
    )
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * FROM episode_updates WHERE tconst NOT IN ('', '\N')
)
