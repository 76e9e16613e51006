"""Rules for conforming lake rows to the serving schemas.

The lake stores unknown values as null. The serving tables' partition and sort columns are
non-nullable, so an unknown decade, season or episode number defaults to 0.
"""

from lakemart.operators.conform import ConformanceRules
from lakemart.schemas import SERVING_EPISODES, SERVING_TITLES

UNKNOWN = 0
UNKNOWN_TYPE = "unknown"

# Inclusive bounds for unsigned columns: 16 bits for years, any non-negative 32-bit integer for counts.
YEAR_RANGE = (0, 65535)
COUNT_RANGE = (0, 2**31 - 1)

TITLE_RULES = ConformanceRules(
    SERVING_TITLES,
    defaults={
        "title_type": UNKNOWN_TYPE,
        "original_title": "",
        "is_adult": 0,
        "decade": UNKNOWN,
        "has_rating": 0,
    },
    ranges={"decade": YEAR_RANGE},
)
EPISODE_RULES = ConformanceRules(
    SERVING_EPISODES,
    defaults={"season_number": UNKNOWN, "episode_number": UNKNOWN, "decade": UNKNOWN},
    ranges={
        "season_number": COUNT_RANGE,
        "episode_number": COUNT_RANGE,
        "decade": YEAR_RANGE,
    },
)
