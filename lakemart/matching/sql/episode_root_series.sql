-- uses: clean_titles, clean_episodes
-- Walks down from the roots, so episodes on or below a ring are never reached.
WITH RECURSIVE links AS (SELECT * FROM clean_episodes WHERE episode_tconst IS NOT NULL),
reached AS (
    SELECT l.episode_tconst, l.parent_tconst AS root_tconst, 1 AS depth
    FROM links l ANTI JOIN links p ON p.episode_tconst = l.parent_tconst
    UNION ALL
    SELECT l.episode_tconst, r.root_tconst, r.depth + 1
    FROM reached r JOIN links l ON l.parent_tconst = r.episode_tconst
)
SELECT episode_tconst, root_tconst, primary_title AS root_title, depth, depth IS NULL AS endless
FROM links LEFT JOIN reached USING (episode_tconst) LEFT JOIN clean_titles ON tconst = root_tconst
