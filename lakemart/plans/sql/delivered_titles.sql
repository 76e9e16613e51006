-- uses: wide_title_editions
SELECT * EXCLUDE (edition) FROM wide_title_editions WHERE edition = 'delivery'
