-- uses: title_rows
-- Each title's row at every moment at which it was set; the dump's has no time.
SELECT * FROM title_rows
WHERE origin = 'feed' OR (origin = 'dump' AND NOT removed)
QUALIFY 1 = row_number() OVER (PARTITION BY tconst, changed_at ORDER BY update_id DESC)
