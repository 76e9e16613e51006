"""Incremental maintenance of the genre rollup from batches of changes, without rescanning the catalog."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes.feeds import (
    CHANGE_ORDER,
    clean_rating_changes,
    clean_title_changes,
)
from lakemart.functions import not_null
from lakemart.functions.dates import in_utc_month, utc_month
from lakemart.functions.measures import total
from lakemart.operators.joins import JoinSide
from lakemart.plans.serving_rules import TITLE_RULES, UNKNOWN
from lakemart.schemas import GENRE_ROLLUP, RATING_COLUMNS, Layout
from lakemart.sources.state import INITIAL_BATCH_ID, BatchPartitionedTable, KeyedState
from lakemart.sources.tables import Table

_VERSION_FIELDS = "changed_at: timestamp, update_id: bigint"
_DIMENSIONS_TYPE = f"struct<{_VERSION_FIELDS}, decade: int, genres: array<string>>"
_RATING_TYPE = f"struct<{_VERSION_FIELDS}, average_rating: float, num_votes: int>"

# Per-title state: the current values and those before the batch that last changed the title. Each struct
# starts with its version fields (null for dump rows), so the greater of two structs is the latest.
_TITLE_FACTS = Layout(
    "title_facts",
    {
        "tconst": "string",
        "place": _DIMENSIONS_TYPE,
        "rating": _RATING_TYPE,
        "old_place": _DIMENSIONS_TYPE,
        "old_rating": _RATING_TYPE,
    },
)

# Count entries per rating value instead of summing ratings, so that retractions are exact.
_RATING_COUNTS_KEY = ("genre", "decade", "average_rating")
_RATING_COUNTS = Layout(
    "rating_tally",
    {
        "genre": "string",
        "decade": "int",
        "average_rating": "float",
        "entries": "bigint",
        "votes": "bigint",
    },
)


class IncrementalRollup:
    """A materialized genre rollup that retracts the old contributions of changed titles and adds their new ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, GENRE_ROLLUP)
        state_dir = f"{folder}/_state/{GENRE_ROLLUP.name}"
        self._facts = KeyedState(spark, state_dir, _TITLE_FACTS, "tconst")
        self._tallies = BatchPartitionedTable(spark, state_dir, _RATING_COUNTS)

    def start(self, titles: DataFrame, ratings: DataFrame | None = None) -> None:
        """Initialize the rollup state, unless it already exists.

        Pass either denormalized titles, or cleaned titles and ratings. With the latter, a rating with no
        matching title is included as soon as the title is inserted.
        """
        if self._tallies.last_complete() is not None:
            return
        df = (
            titles
            if ratings is None
            else titles.join(ratings, "tconst", "full").filter(not_null("tconst"))
        )
        snapshot = df.withColumns(
            {"removed": F.lit(False), **dict.fromkeys(CHANGE_ORDER, F.lit(None))}
        )
        facts = snapshot.select(
            "tconst", _dimensions_struct(), _rating_struct()
        ).selectExpr("*", "NULL AS old_place", "NULL AS old_rating")
        self._commit(
            INITIAL_BATCH_ID, _entries(self._facts.start_with(facts), "place", "rating")
        )

    def apply(
        self, batch_id: int, title_feed: DataFrame | None, rating_feed: DataFrame
    ) -> None:
        """Apply a batch of raw feed rows idempotently. Batch IDs must be consecutive, starting at 0."""
        last_batch_id = self._tallies.last_complete()
        if last_batch_id is None or batch_id > last_batch_id + 1:
            raise ValueError(
                f"Batch {batch_id} cannot follow {'no start' if last_batch_id is None else f'batch {last_batch_id}'}"
            )
        if batch_id <= last_batch_id:
            # The previous attempt may have failed after writing the counts but before replacing the table.
            self.table.replace(_aggregate_rollup(self._tallies.read([last_batch_id])))
            return

        updates = clean_rating_changes(rating_feed).select(
            "tconst",
            F.lit(None).cast(_DIMENSIONS_TYPE).alias("place"),
            _rating_struct(),
        )
        if title_feed is not None:
            updates = updates.unionByName(
                clean_title_changes(title_feed).select("tconst", _dimensions_struct()),
                allowMissingColumns=True,
            )
        stored_facts = self._facts.versions(
            batch_id, JoinSide(updates.select("tconst").distinct())
        )
        previous_facts = stored_facts.selectExpr(
            *updates.columns, "place AS old_place", "rating AS old_rating"
        )
        by_title = previous_facts.unionByName(
            updates, allowMissingColumns=True
        ).groupBy("tconst")
        facts = self._facts.update(
            batch_id,
            by_title.agg(
                *(F.max(name).alias(name) for name in previous_facts.columns[1:])
            ),
        )

        retractions = _entries(facts, "old_place", "old_rating", sign=-1)
        additions = _entries(facts, "place", "rating")
        self._commit(
            batch_id,
            self._tallies.read([last_batch_id])
            .drop("batch_id")
            .union(retractions)
            .union(additions),
        )

    def after_batches(self, batch_ids: range) -> DataFrame:
        """Return a full snapshot of the rollup after each given batch, tagged with its ``batch_id``."""
        return _aggregate_rollup(self._tallies.read(batch_ids), "batch_id")

    def _commit(self, batch_id: int, entries: DataFrame) -> None:
        rating_counts = entries.groupBy(*_RATING_COUNTS_KEY).agg(
            F.sum("entries").alias("entries"), total("votes").alias("votes")
        )
        self.table.replace(
            _aggregate_rollup(
                self._tallies.write(batch_id, rating_counts.filter("entries > 0"))
            )
        )


def apply_by_month(
    rollup: IncrementalRollup, title_feed: DataFrame, rating_feed: DataFrame
) -> DataFrame:
    """Apply the feeds in one batch per UTC month of arrival and return the rollup after each ``batch_month``."""
    arrival_month = utc_month("received_at")
    distinct_months = (
        title_feed.select(arrival_month)
        .union(rating_feed.select(arrival_month))
        .distinct()
    )
    months: list[date] = sorted(month for (month,) in distinct_months.collect())
    for batch_id, month in enumerate(months):
        in_month = in_utc_month("received_at", month)
        rollup.apply(
            batch_id, title_feed.filter(in_month), rating_feed.filter(in_month)
        )
    batch_month = F.get(
        F.lit(months).cast("array<date>"), F.col("batch_id").cast("int")
    )
    return rollup.after_batches(range(len(months))).select(
        batch_month.alias("batch_month"), *GENRE_ROLLUP.columns
    )


def _dimensions_struct() -> Column:
    """Build a title's versioned rollup dimensions. Genres are null if it is deleted or fails the serving rules."""
    genres = F.when(~F.col("removed") & TITLE_RULES.fits(), F.col("genres"))
    decade = F.coalesce("decade", F.lit(UNKNOWN))
    return F.struct(
        *CHANGE_ORDER, decade.alias("decade"), genres.alias("genres")
    ).alias("place")


def _rating_struct() -> Column:
    return F.struct(*CHANGE_ORDER, *RATING_COLUMNS).alias("rating")


def _entries(
    facts: DataFrame, dimensions_col: str, rating_col: str, sign: int = 1
) -> DataFrame:
    return facts.filter(f"{rating_col}.average_rating IS NOT NULL").selectExpr(
        f"explode({dimensions_col}.genres) AS genre",
        f"{dimensions_col}.decade",
        f"{rating_col}.average_rating",
        f"{sign}L AS entries",
        f"{sign}L * {rating_col}.num_votes AS votes",
    )


def _aggregate_rollup(rating_counts: DataFrame, *group_cols: str) -> DataFrame:
    rating_sum = F.sum(F.col("average_rating").cast("double") * F.col("entries"))
    return rating_counts.groupBy(*group_cols, "genre", "decade").agg(
        F.sum("entries").alias("title_count"),
        (rating_sum / F.sum("entries")).cast("float").alias("avg_rating"),
        F.sum("votes").alias("total_votes"),
    )
