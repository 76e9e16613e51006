-- uses: wide_title_editions
SELECT * REPLACE (
    coalesce(title_type, 'unknown') AS title_type,
    coalesce(original_title, '') AS original_title,
    coalesce(is_adult::INTEGER, 0) AS is_adult,
    coalesce(decade, 0) AS decade,
    has_rating::INTEGER AS has_rating
)
FROM wide_title_editions
WHERE coalesce(decade, 0) BETWEEN 0 AND 65535
