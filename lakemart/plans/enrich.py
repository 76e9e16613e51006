"""Join the cleaned tables into the wide titles and episodes tables. Unmatched rows are kept, with nulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import spread_join
from lakemart.schemas import LAKE_EPISODES

# Output-to-source column mappings for the joins to an episode's title, rating and parent series.
EPISODE_TITLE_MAPPING = {"episode_title": "primary_title"}
EPISODE_RATING_MAPPING = {"average_rating": "average_rating", "num_votes": "num_votes"}
SERIES_MAPPING = {
    "series_title": "primary_title",
    "series_start_year": "start_year",
    "decade": "decade",
}


def alias_for_join(table: DataFrame, join_key: str, **columns: str) -> DataFrame:
    """Select ``tconst`` as ``join_key``, and each SQL expression in ``columns`` aliased to its keyword."""
    return table.selectExpr(
        f"tconst AS {join_key}",
        *(f"{expr} AS {alias}" for alias, expr in columns.items()),
    )


def enrich_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the rating and vote count to each title. ``has_rating`` is true when the rating is not null."""
    return titles.join(ratings, "tconst", "left").select(
        "*", F.isnotnull("average_rating").alias("has_rating")
    )


def with_primary_title(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``primary_title`` by ``tconst``. For small inputs such as a chart, only matching titles are shuffled."""
    left_side = JoinSide(df)
    return left_side.rows.join(
        left_side.narrow(titles.select("tconst", "primary_title"), "tconst"),
        "tconst",
        "left",
    )


def with_episode_rating(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    return episodes.join(
        alias_for_join(ratings, "episode_tconst", **EPISODE_RATING_MAPPING),
        "episode_tconst",
        "left",
    )


def with_episode_title(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    return episodes.join(
        alias_for_join(titles, "episode_tconst", **EPISODE_TITLE_MAPPING),
        "episode_tconst",
        "left",
    )


def enrich_episodes(
    episodes: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    parent_titles: DataFrame | None = None,
) -> DataFrame:
    """Add each episode's title and rating, and the title, start year and decade of its series.

    The two joins on the episode id run first to reuse the partitioning from the cleaning step. The
    series join is salted to handle series with very many episodes. ``parent_titles`` is a subset of
    ``titles`` that must contain every episode's series; passing it avoids shuffling all titles in that join.
    """
    enriched_df = with_episode_title(with_episode_rating(episodes, ratings), titles)
    series = alias_for_join(
        titles if parent_titles is None else parent_titles,
        "parent_tconst",
        **SERIES_MAPPING,
    )
    wide_df = spread_join(
        enriched_df,
        series,
        "parent_tconst",
        spread_by=["episode_tconst"],
        keys_from=episodes,
    )
    return wide_df.selectExpr(*LAKE_EPISODES.columns)
