"""Generate a small test catalog by sampling edge-case values. All data, including the corrupt text, is synthetic."""

from collections.abc import Callable, Iterator
from datetime import timedelta
from random import Random

from lakemart.schemas import (
    BASICS,
    DATASETS,
    DUMP_LINES,
    EPISODE_UPDATES,
    EPISODES,
    RATING_UPDATES,
    RATINGS,
    TITLE_UPDATES,
    Layout,
)
from tests.support import make_timestamp

MISSING_VALUES = [None, "", "\\N"]
LONG_SERIES, BUSY_MOVIE = "tc0000007", "tc0000011"
IDS = [f"tc{number:07d}" for number in range(150)] + [
    "TC0000007",
    "tc0000007 ",
    "tc10000000",
    "tc～",
    "tc😀",
]

TYPES = (
    ["movie"] * 5
    + ["tvEpisode"] * 3
    + ["tvSeries"] * 3
    + ["unknown", "a/b c%41=*", None]
)
NAMES = [
    *(
        "The Long Winter",
        "the long winter ",
        "The Long Winter II",
        "THE LONG-WINTER!",
        "The Long Wintre",
    ),
    *(
        '"Unclosed',
        'Say "when"',
        "back\\slash\\",
        "#1",
        "NULL",
        "0047",
        " ",
        "Ab",
        "Episode 1.1",
    ),
    *(
        "Café",
        "Café",
        "Долгая зима",
        "ДОЛГАЯ ЗИМА",
        "ながいふゆ",
        "😀😀😀",
        "～",
        "𠀀𠀁𠀂𠀃",
        "saga " * 900,
    ),
    *(
        f"Harbour {word}"
        for word in "lights lamps nights tales winds bells songs wars".split()
    ),
    *MISSING_VALUES,
]
FLAGS = ["0", "0", "1", "true", " 1", *MISSING_VALUES]
YEARS = ["1994"] * 4 + [
    "1999",
    " 2021 ",
    "+2024",
    "2024",
    "3",
    "-1",
    "19990412",
    "199?",
    None,
    "\\N",
]
RUNTIMES = [
    "59",
    "60",
    "89",
    "90",
    "119",
    "120",
    "180",
    "0",
    "-5",
    "2147483647",
    "90.5",
    "1e3",
    "Drama",
    *MISSING_VALUES,
]
GENRES = [
    "Drama",
    "Drama,Comedy",
    "Comedy,Drama",
    "Drama,Drama",
    "drama, Drama",
    "Crime,,War",
    "War,",
    *MISSING_VALUES,
]
RATING_TEXTS = [
    *(
        "7.0",
        "7.1",
        "7.2",
        "7.3",
        "7.4",
        "7.5",
        "7",
        "8.",
        ".5e1",
        " 6.9 ",
        "1.0",
        "10.0",
        "10.5",
        "-0.0",
        "0",
    ),
    *("7,5", "n/a", "NaN", "Infinity", "1e39", "7.5f", *MISSING_VALUES),
]
VOTE_TEXTS = [
    "5",
    "100",
    "999",
    "1000",
    "1204",
    "50000",
    "2147483647",
    "0",
    "-3",
    "1,204",
    "12.0",
    *MISSING_VALUES,
]
SEASONS = ["1"] * 4 + ["2", "2", "3", "7", "2019", "70000", "0", "-1", "S2", None]
EPISODE_NUMBERS = [*map(str, range(1, 9)), "2147483647", "0", "-1", "4a", None]


def generate_edge_case_catalog(seed: int = 7) -> Iterator[tuple[Layout, list[tuple]]]:
    """Yield the seven input tables, skewed so one series has a third of the episodes and one movie a third of the changes."""
    rng = Random(seed)

    def sample_id(hot_key: str | None = None) -> str | None:
        return (
            hot_key
            if hot_key and rng.random() < 1 / 3
            else rng.choice(IDS + MISSING_VALUES)
        )

    def make_title(hot_key: str | None = None) -> tuple:
        return sample_id(hot_key), *map(
            rng.choice, (TYPES, NAMES, NAMES, FLAGS, YEARS, YEARS, RUNTIMES, GENRES)
        )

    def make_rating(hot_key: str | None = None) -> tuple:
        rating_values = RATING_TEXTS if rng.random() < 0.4 else RATING_TEXTS[:6]
        return sample_id(hot_key), rng.choice(rating_values), rng.choice(VOTE_TEXTS)

    def make_episode(hot_key: str | None = None) -> tuple:
        parent = rng.choice([LONG_SERIES, rng.choice(IDS[:12]), sample_id()])
        return (
            sample_id(hot_key),
            parent,
            rng.choice(SEASONS),
            rng.choice(EPISODE_NUMBERS),
        )

    row_factories = {
        BASICS.name: make_title,
        RATINGS.name: make_rating,
        EPISODES.name: make_episode,
    }
    for dataset in DATASETS:
        rows = [row_factories[dataset.name]() for _ in range(220)]
        yield dataset.layout, rows + rng.sample(rows, 10) + [rows[0]] * 100
    yield DUMP_LINES, _generate_dump_lines(rng, row_factories)
    yield TITLE_UPDATES, _generate_change_feed(rng, make_title, 150, deletes=True)
    yield EPISODE_UPDATES, _generate_change_feed(rng, make_episode, 200, deletes=True)
    yield RATING_UPDATES, _generate_change_feed(rng, make_rating, 900, deletes=False)


def _generate_dump_lines(
    rng: Random, row_factories: dict[str, Callable[[], tuple]]
) -> list[tuple]:
    def make_tsv_line(row: tuple) -> str:
        valid_line = "\t".join("\\N" if field is None else field for field in row)
        malformed_lines = [
            "",
            " \t ",
            valid_line + "\textra",
            valid_line + "\t",
            valid_line[: len(valid_line) // 2],
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.2 else valid_line

    files = {("names", "names.tsv.gz"): ["nconst\tname", "nm1\tSomeone"]}
    for dataset in DATASETS:
        header = "\t".join(dataset.columns)
        files[dataset.name, f"{dataset.name}-0.tsv.gz"] = [
            header,
            *(make_tsv_line(row_factories[dataset.name]()) for _ in range(40)),
        ]
        files[dataset.name, f"_{dataset.name} 1+1/%.gz"] = [
            "any\theader",
            header,
            make_tsv_line(row_factories[dataset.name]()),
        ]
        files[dataset.name, f"{dataset.name}-empty.tsv.gz"] = [header]
    lines = [
        (file, dataset, *line)
        for (dataset, file), lines in files.items()
        for line in enumerate(lines, 1)
    ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_change_feed(
    rng: Random, row_factory: Callable[[str], tuple], n_changes: int, deletes: bool
) -> list[tuple]:
    """Generate change events on a ten-minute grid around a few midnights, so ties and boundary values are common."""
    rows = []
    for update_id in rng.sample(range(n_changes), n_changes):
        fields = row_factory(BUSY_MOVIE)
        if deletes:
            fields = (
                (fields[0], *[None] * (len(fields) - 1), True)
                if rng.random() < 0.2
                else (*fields, False)
            )
        changed_at = make_timestamp(
            minutes=10 * rng.randrange(-40, 40),
            days=rng.choice([5, 12, 31, 38, 61, 68]),
        )
        changed_at += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        delay = timedelta(
            seconds=rng.choice([-5, 0.5, 30, 30, 3600, 3601, 864_000, 3_000_000])
        )
        rows.append((update_id, *fields, changed_at, changed_at + delay))
    return sorted(rows + rng.sample(rows, n_changes // 10), key=lambda row: row[-1])
