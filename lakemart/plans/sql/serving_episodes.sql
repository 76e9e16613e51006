-- uses: serving_episode_editions
SELECT * EXCLUDE (edition) FROM serving_episode_editions WHERE edition = 'dump'
