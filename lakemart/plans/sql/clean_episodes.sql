-- uses: episode_rows
SELECT episode_tconst, parent_tconst, season_number, episode_number
FROM episode_rows
WHERE origin = 'dump' AND NOT removed
