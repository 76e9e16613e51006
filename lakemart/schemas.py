"""Explicit schemas for the inputs, the lake and the serving store. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Layout:
    """A table's name, Spark schema and physical file layout.

    ``gather`` shuffles rows by the partition columns before writing, which keeps the file count low.
    ``by_range`` range-partitions them by the sort order instead, so that a filter on the leading
    sort column skips nearly all files.

    ``hidden`` columns hold internal metadata that is stored with the rows but not exposed to the
    table's users. They are read as null from files that lack them.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    gather: bool = True
    by_range: bool = False
    hidden: Mapping[str, str] = field(default_factory=dict)

    @property
    def order(self) -> tuple[str, ...]:
        return *self.partition_by, *self.sort_by

    @property
    def stored(self) -> "Layout":
        """This layout with its hidden columns exposed as regular columns."""
        return replace(self, columns={**self.columns, **self.hidden}, hidden={})

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Dataset:
    """One of the three TSV exports in a dump. Rows missing a ``required`` field are invalid."""

    name: str
    file_name: str
    layout: Layout
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.layout.columns)


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


# File names and field order of the exports.
BASICS = Dataset(
    "basics",
    "title.basics.tsv.gz",
    Layout(
        "title_basics",
        _string_columns(
            "tconst titletype primarytitle originaltitle isadult startyear endyear runtimeminutes genres"
        ),
    ),
    required=("tconst", "primarytitle"),
)
RATINGS = Dataset(
    "ratings",
    "title.ratings.tsv.gz",
    Layout("title_ratings", _string_columns("tconst averagerating numvotes")),
)
EPISODES = Dataset(
    "episodes",
    "title.episode.tsv.gz",
    Layout(
        "title_episodes",
        _string_columns("tconst parenttconst seasonnumber episodenumber"),
    ),
    required=("parenttconst",),
)
DATASETS = (BASICS, RATINGS, EPISODES)

# Values of title_type that jobs filter on.
MOVIE_TYPE = "movie"
EPISODE_TYPE = "tvEpisode"
SERIES_TYPES = ("tvSeries", "tvMiniSeries")

# Minimum and maximum rating.
RATING_SCALE = (1, 10)

DUMP_LINES = Layout(
    "dump_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "dataset": "string",
        "line_no": "int",
        "line": "string",
    },
)


def _build_feed_layout(name: str, dataset: Dataset, **flag_columns: str) -> Layout:
    timestamp_columns = {"changed_at": "timestamp", "received_at": "timestamp"}
    return Layout(
        name,
        {
            "update_id": "bigint",
            **dataset.layout.columns,
            **flag_columns,
            **timestamp_columns,
        },
    )


TITLE_UPDATES = _build_feed_layout("title_updates", BASICS, deleted="boolean")
EPISODE_UPDATES = _build_feed_layout("episode_updates", EPISODES, deleted="boolean")
RATING_UPDATES = _build_feed_layout("rating_updates", RATINGS)
FEEDS = (TITLE_UPDATES, EPISODE_UPDATES, RATING_UPDATES)

TITLE_COLUMNS = {
    "tconst": "string",
    "title_type": "string",
    "primary_title": "string",
    "original_title": "string",
    "is_adult": "boolean",
    "start_year": "int",
    "end_year": "int",
    "runtime_minutes": "int",
    "genres": "array<string>",
    "decade": "int",
}
RATING_COLUMNS = {"average_rating": "float", "num_votes": "int"}

# Identifies the change that set a title's rating; null if the rating came from the dump.
RATING_LINEAGE_COLUMNS = {"rated_at": "timestamp", "rating_update_id": "bigint"}

LAKE_TITLES = Layout(
    "titles",
    {**TITLE_COLUMNS, **RATING_COLUMNS, "has_rating": "boolean"},
    partition_by=("title_type", "decade"),
    sort_by=("tconst",),
    hidden=RATING_LINEAGE_COLUMNS,
)
LAKE_EPISODES = Layout(
    "episodes",
    {
        **_string_columns("episode_tconst parent_tconst episode_title series_title"),
        "season_number": "int",
        "episode_number": "int",
        "series_start_year": "int",
        "decade": "int",
        **RATING_COLUMNS,
    },
    partition_by=("decade",),
    sort_by=("parent_tconst", "season_number", "episode_number", "episode_tconst"),
    by_range=True,
)

# Identifies the lake a serving row was loaded from; null if the row was appended or came from a live feed.
_LOAD_LINEAGE_COLUMNS = {"lake_id": "string"}

SERVING_TITLES = replace(
    LAKE_TITLES,
    columns={**LAKE_TITLES.columns, "is_adult": "int", "has_rating": "int"},
    hidden=_LOAD_LINEAGE_COLUMNS,
)
SERVING_EPISODES = replace(LAKE_EPISODES, hidden=_LOAD_LINEAGE_COLUMNS)
GENRE_ROLLUP = Layout(
    "genre_decade_stats",
    {
        "genre": "string",
        "decade": "int",
        "title_count": "bigint",
        "avg_rating": "float",
        "total_votes": "bigint",
    },
    sort_by=("genre", "decade"),
)
