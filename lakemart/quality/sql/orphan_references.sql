-- uses: clean_titles, clean_ratings, clean_episodes
WITH links AS (SELECT episode_tconst AS tconst, parent_tconst FROM clean_episodes WHERE episode_tconst IS NOT NULL)
SELECT 'parent_missing' AS issue, l.tconst, parent_tconst
FROM links l ANTI JOIN clean_titles t ON t.tconst = parent_tconst
UNION ALL
SELECT 'parent_not_series', l.tconst, parent_tconst
FROM links l JOIN clean_titles t ON t.tconst = parent_tconst
WHERE coalesce(title_type, '') NOT IN ('tvSeries', 'tvMiniSeries')
UNION ALL
SELECT 'rating_without_title', tconst, NULL
FROM clean_ratings ANTI JOIN clean_titles USING (tconst) WHERE tconst IS NOT NULL
UNION ALL
SELECT 'episode_without_title', tconst, NULL FROM links ANTI JOIN clean_titles USING (tconst)
UNION ALL
SELECT 'episode_without_link', tconst, NULL
FROM clean_titles ANTI JOIN links USING (tconst) WHERE title_type = 'tvEpisode'
