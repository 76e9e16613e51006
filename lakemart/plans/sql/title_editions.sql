-- uses: title_rows
-- The clean titles in three editions: the dump, the later delivery, and the dump merged with the feed.
SELECT * EXCLUDE (origin, update_id, changed_at, received_at, removed)
FROM (
    SELECT origin AS edition, * FROM title_rows WHERE origin <> 'feed'
    UNION ALL
    SELECT 'merged', * FROM title_rows WHERE origin <> 'delivery'
    QUALIFY 1 = row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, update_id DESC)
)
WHERE NOT removed
