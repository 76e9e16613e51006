-- uses: rating_rows
-- Each rating change once, with its time also as a UTC wall-clock time.
SELECT * EXCLUDE (origin), make_timestamp(epoch_us(changed_at)) AS utc FROM rating_rows WHERE origin = 'feed'
