-- uses: clean_titles, clean_episodes
WITH dated AS (SELECT * FROM clean_titles WHERE start_year BETWEEN 1870 AND 2100),
spans AS (
    SELECT
        title_type, start_year,
        greatest(start_year, CASE
            WHEN end_year BETWEEN 1870 AND 2100 THEN end_year
            ELSE (
                SELECT max(d.start_year) FROM clean_episodes e JOIN dated d ON d.tconst = e.episode_tconst
                WHERE e.parent_tconst = s.tconst
            )
        END) AS last_year
    FROM dated s
    WHERE title_type IN ('tvSeries', 'tvMiniSeries')
)
SELECT
    title_type, y::INTEGER AS air_year, count(*) AS running_count,
    count(*) FILTER (y = start_year) AS started_count, count(*) FILTER (y = last_year) AS ended_count
FROM spans JOIN generate_series(1870, 2100) years (y) ON y BETWEEN start_year AND last_year
GROUP BY ALL
