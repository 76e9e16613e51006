-- uses: serving_title_editions
SELECT * EXCLUDE (edition) FROM serving_title_editions WHERE edition = 'dump'
