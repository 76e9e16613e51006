-- uses: rating_feed, clean_ratings, clean_titles
SELECT
    week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY sum(gain) DESC, tconst))::INTEGER AS chart_rank,
    tconst, primary_title, sum(gain)::BIGINT AS votes_gained
FROM (
    SELECT
        tconst, date_trunc('week', utc)::DATE AS week_start,
        f.num_votes::BIGINT
            - coalesce(lag(f.num_votes) OVER (PARTITION BY tconst ORDER BY utc, update_id), d.num_votes, 0) AS gain
    FROM rating_feed f LEFT JOIN clean_ratings d USING (tconst)
    WHERE f.num_votes IS NOT NULL
)
LEFT JOIN clean_titles USING (tconst)
GROUP BY week_start, tconst, primary_title
QUALIFY chart_rank <= 10
