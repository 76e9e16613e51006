"""A catalog dump and the tables derived from it."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.joins import JoinSide
from lakemart.plans.clean import (
    normalize_nulls,
    clean_episodes,
    clean_ratings,
    clean_titles,
)
from lakemart.plans.enrich import (
    SERIES_MAPPING,
    enrich_episodes,
    enrich_titles,
    with_episode_rating,
)
from lakemart.plans.serving_rules import EPISODE_RULES, TITLE_RULES
from lakemart.schemas import BASICS, DUMP_LINES, EPISODES, RATINGS, Dataset
from lakemart.sources.delimited import parse_lines, read_export
from lakemart.sources.tables import read_input


class Dump:
    """Lazy views of a dump at each pipeline stage. Nothing is persisted, and datasets are read only when needed."""

    def __init__(self, raw: Callable[[Dataset], DataFrame]):
        self.raw = raw

    @classmethod
    def from_files(cls, spark: SparkSession, raw_dir: str) -> "Dump":
        """Create a dump from tab-separated files."""
        return cls(lambda dataset: read_export(spark, raw_dir, dataset))

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Dump":
        """Create a dump from raw rows stored as Parquet."""
        return cls(lambda dataset: read_input(spark, data_dir, dataset.layout))

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Dump":
        """Create a dump from a single DataFrame of unparsed lines."""
        return cls(lambda dataset: parse_lines(lines, dataset))

    @classmethod
    def from_line_table(cls, spark: SparkSession, data_dir: str) -> "Dump":
        """Create a dump from the unparsed lines in the ``dump_lines`` Parquet table."""
        return cls.from_lines(read_input(spark, data_dir, DUMP_LINES))

    @cached_property
    def titles(self) -> DataFrame:
        return clean_titles(self.raw(BASICS))

    def titles_with(self, *columns: str) -> DataFrame:
        """Return cleaned titles with only the id and ``columns``. This is cheaper than selecting from ``titles``."""
        return clean_titles(self.raw(BASICS), columns)

    @cached_property
    def ratings(self) -> DataFrame:
        return clean_ratings(self.raw(RATINGS))

    @cached_property
    def episodes(self) -> DataFrame:
        return clean_episodes(self.raw(EPISODES))

    @cached_property
    def episode_ids(self) -> DataFrame:
        return self.episodes.select("episode_tconst")

    @cached_property
    def episode_ratings(self) -> DataFrame:
        """Cleaned episodes joined to their ratings, for jobs that do not need title names."""
        return with_episode_rating(self.episodes, self.ratings)

    @cached_property
    def wide_titles(self) -> DataFrame:
        return enrich_titles(self.titles, self.ratings)

    @cached_property
    def wide_episodes(self) -> DataFrame:
        return enrich_episodes(
            self.episodes, self.titles_with(*SERIES_MAPPING.values()), self.ratings
        )

    @cached_property
    def serving_titles(self) -> DataFrame:
        return TITLE_RULES.accepted(self.wide_titles)

    @cached_property
    def serving_episodes(self) -> DataFrame:
        return EPISODE_RULES.accepted(self.wide_episodes)

    def rated_episodes_of(self, series_id: str) -> DataFrame:
        """Return a series' serving episodes without names, cleaning only the raw rows for it and its episodes."""
        raw_episodes = normalize_nulls(self.raw(EPISODES), EPISODES)
        candidate_ids = JoinSide(
            raw_episodes.filter(F.col("parenttconst") == series_id)
            .selectExpr("tconst AS wanted")
            .distinct()
        )
        # Include all duplicates of each id, since the row kept by deduplication may belong to another series.
        raw_episodes = candidate_ids.join_to(
            raw_episodes, F.expr("tconst <=> wanted"), "left_semi"
        )
        raw_ratings = candidate_ids.join_to(
            self.raw(RATINGS), F.expr("tconst = wanted"), "left_semi"
        )
        series = clean_titles(
            self.raw(BASICS).filter(F.col("tconst") == series_id), ["decade"]
        )
        episodes = clean_episodes(raw_episodes).filter(
            F.col("parent_tconst") == series_id
        )
        rated_episodes = with_episode_rating(
            episodes, clean_ratings(raw_ratings)
        ).withColumn("decade", series.select("decade").scalar())
        return EPISODE_RULES.convert(rated_episodes.filter(EPISODE_RULES.fits()))
