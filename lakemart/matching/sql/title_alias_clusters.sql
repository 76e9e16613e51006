-- uses: clean_titles
-- Every name collects the least id of each name that it can reach.
WITH RECURSIVE names AS (
    SELECT DISTINCT tconst, nullif(lower(trim(unnest([primary_title, original_title]), ' ')), '') AS name
    FROM clean_titles WHERE title_type IS DISTINCT FROM 'tvEpisode'
),
links AS (SELECT DISTINCT a.name, b.name AS other FROM names a JOIN names b USING (tconst) WHERE a.name <> b.name),
reached AS (
    SELECT name, min(tconst) AS id FROM names GROUP BY name
    UNION
    SELECT other, id FROM reached JOIN links USING (name)
)
SELECT tconst, coalesce(min(id), tconst) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM names LEFT JOIN (SELECT name, min(id) AS id FROM reached GROUP BY name) USING (name)
GROUP BY tconst
