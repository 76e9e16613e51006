-- uses: rating_feed, title_states
SELECT r.update_id, r.tconst, r.changed_at, r.average_rating, s.title_type, s.primary_title, s.decade, s.genres
FROM rating_feed r
ASOF LEFT JOIN (
    SELECT
        tconst, coalesce(epoch_us(changed_at), -9223372036854775807) AS since,
        CASE WHEN NOT removed THEN struct_pack(title_type, primary_title, decade, genres) END AS s
    FROM title_states
) t ON t.tconst = r.tconst AND t.since <= epoch_us(r.changed_at)
