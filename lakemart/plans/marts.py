"""Data marts derived from the serving titles to support genre queries and searches without a full scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count, total
from lakemart.schemas import RATING_COLUMNS, Layout

_PARTITION_COLUMNS = {"title_type": "string", "decade": "int"}

# Including the id in the sort key lets a skewed genre, such as one covering a third of all titles, span many files.
TITLE_GENRES = Layout(
    "title_genres",
    {
        "tconst": "string",
        "genre_position": "int",
        "genre": "string",
        **_PARTITION_COLUMNS,
        **RATING_COLUMNS,
    },
    sort_by=("genre", "tconst"),
)
PARTITION_STATISTICS = Layout(
    "title_partition_statistics",
    {
        **_PARTITION_COLUMNS,
        "row_count": "bigint",
        "row_share": "double",
        "min_rating": "float",
        "max_rating": "float",
        "min_votes": "int",
        "max_votes": "int",
        "genres": "array<string>",
    },
    hidden={"fingerprint": "bigint"},
)


def build_genre_rollup(titles: DataFrame) -> DataFrame:
    """Aggregate the count, mean rating and votes of rated titles by genre and decade. Each genre entry counts once."""
    exploded_df = titles.filter("has_rating = 1").withColumn(
        "genre", F.explode("genres")
    )
    return exploded_df.groupBy("genre", "decade").agg(
        row_count().alias("title_count"),
        F.avg("average_rating").cast("float").alias("avg_rating"),
        total("num_votes").alias("total_votes"),
    )


def title_genres(titles: DataFrame) -> DataFrame:
    """Explode each title's genre list into one row per entry, with its 1-based position."""
    exploded_df = titles.select("*", F.posexplode("genres").alias("offset", "genre"))
    return exploded_df.withColumn("genre_position", F.col("offset") + 1).select(
        *TITLE_GENRES.columns
    )


def compute_partition_statistics(titles: DataFrame) -> DataFrame:
    """Compute each partition's row count, min/max ratings and votes, and distinct genres."""
    exploded_df = titles.select(
        "*", F.posexplode_outer("genres").alias("offset", "genre")
    )
    return exploded_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.count_if(F.coalesce("offset", F.lit(0)) == 0).alias("row_count"),
        F.min("average_rating").alias("min_rating"),
        F.max("average_rating").alias("max_rating"),
        F.min("num_votes").alias("min_votes"),
        F.max("num_votes").alias("max_votes"),
        F.sort_array(F.collect_set("genre")).alias("genres"),
    )


def partition_may_match(genre: str, min_rating: float, min_votes: int) -> Column:
    """Build a pruning predicate that keeps partitions whose statistics allow a :func:`search_titles` match."""
    return _matches_search_criteria(
        genre, "max_rating", min_rating, "max_votes", min_votes
    )


def search_titles(
    titles: DataFrame, genre: str, min_rating: float, min_votes: int
) -> DataFrame:
    """Return titles that list ``genre`` (exact match) and meet both the rating and vote thresholds."""
    matches = titles.filter(
        _matches_search_criteria(
            genre, "average_rating", min_rating, "num_votes", min_votes
        )
    )
    return matches.select(
        "tconst", *_PARTITION_COLUMNS, "primary_title", "genres", *RATING_COLUMNS
    )


def _matches_search_criteria(
    genre: str, rating_column: str, min_rating: float, votes_column: str, min_votes: int
) -> Column:
    # Compare as floats: a stored 7.1 widened to a double would fall below a threshold of 7.1.
    rating_threshold = F.lit(min_rating).cast("float")
    return (
        F.array_contains("genres", genre)
        & (F.col(rating_column) >= rating_threshold)
        & (F.col(votes_column) >= min_votes)
    )
