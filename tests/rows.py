"""Raw row factories with valid defaults, so each test only specifies the fields it needs."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from lakemart.plans.dump import Dump
from lakemart.schemas import BASICS, EPISODES, RATINGS
from tests.support import create_df

Text = str | None


def title(
    tconst: Text,
    name: Text = "A Title",
    *,
    kind: Text = "movie",
    original: Text = "An Original",
    adult: Text = "0",
    year: Text = "1994",
    end: Text = None,
    runtime: Text = "90",
    genres: Text = "Drama",
) -> tuple:
    return tconst, kind, name, original, adult, year, end, runtime, genres


def rating(tconst: Text, mean: Text = "7.5", votes: Text = "1000") -> tuple:
    return tconst, mean, votes


def episode(
    tconst: Text, parent: Text = "s1", season: Text = "1", number: Text = "1"
) -> tuple:
    return tconst, parent, season, number


def make_update(update_id: int, row: tuple, timestamp: datetime) -> tuple:
    """Build an upsert event for the title or episode change feed from a raw row."""
    return update_id, *row, False, timestamp, timestamp


def make_deletion(update_id: int, tconst: Text, timestamp: datetime) -> tuple:
    """Build a delete event for the title change feed."""
    return (
        update_id,
        tconst,
        *[None] * (len(BASICS.columns) - 1),
        True,
        timestamp,
        timestamp,
    )


def make_rating_update(
    update_id: int, tconst: Text, mean: Text, timestamp: datetime, votes: Text = "1000"
) -> tuple:
    return update_id, tconst, mean, votes, timestamp, timestamp


def make_dump(
    spark: SparkSession,
    titles: Iterable = (),
    ratings: Iterable = (),
    episodes: Iterable = (),
) -> Dump:
    rows_by_dataset = {
        BASICS.name: list(titles),
        RATINGS.name: list(ratings),
        EPISODES.name: list(episodes),
    }
    return Dump(
        lambda dataset: create_df(
            spark, dataset.layout.ddl, rows_by_dataset[dataset.name]
        )
    )
