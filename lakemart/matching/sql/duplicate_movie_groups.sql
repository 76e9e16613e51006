-- uses: near_duplicate_movies
-- Every movie collects the ids that it can reach over true pairs.
WITH RECURSIVE links AS (
    SELECT tconst_a AS tconst, tconst_b AS other FROM near_duplicate_movies
    UNION ALL
    SELECT tconst_b, tconst_a FROM near_duplicate_movies
),
reached AS (
    SELECT tconst, tconst AS id FROM links
    UNION
    SELECT other, id FROM reached JOIN links USING (tconst)
)
SELECT tconst, min(id) AS group_id, count(*) AS group_size FROM reached GROUP BY tconst
