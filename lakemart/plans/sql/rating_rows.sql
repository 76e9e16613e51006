-- uses: raw_ratings, delivered_fields
-- Typed ratings by origin: the surviving copies of the dump and of the later delivery, and every change.
SELECT
    origin, update_id, changed_at, received_at, tconst,
    CASE
        WHEN regexp_full_match(averagerating, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
            AND isfinite(try_cast(averagerating AS FLOAT))
        THEN try_cast(averagerating AS FLOAT)
    END AS average_rating,
    try_cast(regexp_extract(numvotes, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS num_votes
FROM (
    SELECT *
    FROM (
        SELECT 'dump' AS origin, * FROM raw_ratings
        UNION ALL
        SELECT 'delivery', f[1], f[2], f[3] FROM delivered_fields WHERE dataset = 'ratings'
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY origin, tconst ORDER BY averagerating DESC, numvotes DESC)
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * FROM rating_updates WHERE tconst NOT IN ('', '\N')
)
