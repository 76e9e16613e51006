-- uses: title_editions
SELECT * EXCLUDE (edition) FROM title_editions WHERE edition = 'dump'
