SELECT nullif(nullif(COLUMNS(*), ''), '\N') FROM title_episodes
