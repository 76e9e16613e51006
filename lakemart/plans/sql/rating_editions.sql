-- uses: rating_rows
-- The clean ratings in three editions: the dump, the later delivery, and the dump merged with the feed.
SELECT origin AS edition, tconst, average_rating, num_votes, changed_at FROM rating_rows WHERE origin <> 'feed'
UNION ALL
SELECT 'merged', tconst, average_rating, num_votes, changed_at FROM rating_rows WHERE origin <> 'delivery'
QUALIFY 1 = row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, update_id DESC)
