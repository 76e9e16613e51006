-- uses: episode_rows, title_editions, rating_editions
SELECT
    e.edition, e.episode_tconst, e.parent_tconst,
    own.primary_title AS episode_title, series.primary_title AS series_title,
    e.season_number, e.episode_number,
    series.start_year AS series_start_year, series.decade,
    r.average_rating, r.num_votes
FROM (
    SELECT origin AS edition, * FROM episode_rows WHERE origin <> 'feed'
    UNION ALL
    SELECT 'merged', * FROM episode_rows WHERE origin <> 'delivery'
    QUALIFY 1 = row_number() OVER (PARTITION BY episode_tconst ORDER BY changed_at DESC, update_id DESC)
) e
LEFT JOIN title_editions own ON own.edition = e.edition AND own.tconst = e.episode_tconst
LEFT JOIN title_editions series ON series.edition = e.edition AND series.tconst = e.parent_tconst
LEFT JOIN rating_editions r ON r.edition = e.edition AND r.tconst = e.episode_tconst
WHERE NOT e.removed
