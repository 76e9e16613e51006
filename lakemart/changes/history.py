"""Catalog history: net diffs, SCD Type 2 versions and point-in-time snapshots.

The functions take cleaned tables and the typed changes from ``lakemart.changes.feeds``. Rows from the
dump are treated as changes with a null timestamp, so they sort first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.changes.feeds import CHANGE_ORDER, get_latest_changes
from lakemart.functions import not_null
from lakemart.functions.dates import utc_month
from lakemart.functions.measures import true_condition_names, row_count
from lakemart.operators.ordered import OrderedGroups
from lakemart.schemas import RATING_COLUMNS, TITLE_COLUMNS, Layout

# A change to any of these columns creates a new version of the title.
TRACKED_COLUMNS = (
    "title_type",
    "primary_title",
    "start_year",
    "runtime_minutes",
    "genres",
)

TITLE_HISTORY = Layout(
    "title_history",
    {
        "tconst": "string",
        "version_no": "int",
        **{name: TITLE_COLUMNS[name] for name in TRACKED_COLUMNS},
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
)
MONTH_END_RATINGS = Layout(
    "month_end_ratings",
    {
        "month_start": "date",
        "tconst": "string",
        **RATING_COLUMNS,
        "change_count": "bigint",
    },
    partition_by=("month_start",),
    gather=False,
)


def catalog_diff(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the net added, removed and changed titles after applying all changes, with the columns that differ."""
    value_cols = [name for name in TITLE_COLUMNS if name != "tconst"]
    new_df = get_latest_changes(changes, "tconst").select(
        "tconst", F.when(~F.col("removed"), F.struct(*value_cols)).alias("new")
    )
    old_df = titles.select("tconst", F.struct(*value_cols).alias("old"))
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    diff_flags = {
        name: F.expr(f"change_kind = 'changed' AND NOT old.{name} <=> new.{name}")
        for name in value_cols
    }
    return (
        new_df.join(old_df, "tconst", "left")
        .filter("NOT old <=> new")
        .withColumn("change_kind", change_kind)
        .select(
            "tconst",
            "change_kind",
            true_condition_names(diff_flags).alias("changed_columns"),
            F.col("old.primary_title").alias("old_title"),
            F.col("new.primary_title").alias("new_title"),
        )
    )


def title_history(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 title history. ``valid_from`` is null for dump rows, ``valid_to`` for current versions."""
    updates_df = get_latest_changes(
        _with_state(changes, TRACKED_COLUMNS), "tconst", "changed_at"
    ).drop("update_id")
    snapshot_df = _snapshot_states(titles, TRACKED_COLUMNS).drop("update_id")
    changed_ids_df = changes.select("tconst").distinct()

    def order_by_event_time(states: DataFrame) -> OrderedGroups:
        return OrderedGroups.of(states, ["tconst"], ["changed_at"], keys_from=changes)

    # Most titles never change and have a single version, so exclude them from the sort.
    events = order_by_event_time(
        snapshot_df.join(changed_ids_df, "tconst", "left_semi").unionByName(updates_df)
    )
    events = events.with_nearby(
        1, lambda window: {"state_before": F.lag("state").over(window)}
    )
    transitions = order_by_event_time(
        events.rows().filter("NOT state <=> state_before").drop("state_before")
    )
    transitions = transitions.with_running(
        "version_no", F.sum, F.isnotnull("state").cast("int")
    )
    transitions = transitions.with_nearby(
        1, lambda window: {"valid_to": F.lead("changed_at").over(window)}
    )

    unchanged_df = snapshot_df.join(changed_ids_df, "tconst", "left_anti").withColumn(
        "version_no", F.lit(1)
    )
    versions_df = (
        transitions.rows()
        .filter(not_null("state"))
        .unionByName(unchanged_df, allowMissingColumns=True)
    )
    return versions_df.selectExpr(
        "tconst",
        "CAST(version_no AS int) AS version_no",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
    )


def with_title_version(
    ratings: DataFrame, titles: DataFrame, title_changes: DataFrame
) -> DataFrame:
    """As-of join each rating change to its title's type, name, decade and genres (null if the title did not exist).

    Versions and ratings are sorted into one timeline per title and the latest version is forward-filled.
    A range join on validity intervals would compare each of a title's ratings with all of its versions.
    """
    title_cols = ("title_type", "primary_title", "decade", "genres")
    versions_df = _snapshot_states(titles, title_cols).unionByName(
        _with_state(title_changes, title_cols).distinct()
    )
    version = F.struct(*CHANGE_ORDER, "state").alias("version")
    rating_events_df = ratings.select(
        "tconst", *CHANGE_ORDER, "average_rating"
    ).distinct()
    timeline_df = versions_df.select(
        "tconst", *CHANGE_ORDER, F.lit(False).alias("is_rating"), version
    ).unionByName(
        rating_events_df.withColumn("is_rating", F.lit(True)), allowMissingColumns=True
    )
    ids_df = ratings.select("tconst").union(title_changes.select("tconst"))
    ordered = OrderedGroups.of(
        timeline_df,
        ["tconst"],
        ["changed_at", "is_rating", "update_id"],
        keys_from=ids_df,
    )
    enriched_df = (
        ordered.with_running("current", F.max, "version").rows().filter("is_rating")
    )
    return enriched_df.select(
        "update_id", "tconst", "changed_at", "average_rating", "current.state.*"
    )


def month_end_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a full ratings snapshot at the end of each UTC month with changes, with monthly change counts per id."""
    dated_df = changes.withColumn("month", utc_month("changed_at"))
    months = F.lit(
        sorted(month for (month,) in dated_df.select("month").distinct().collect())
    ).cast("array<date>")
    closing_df = get_latest_changes(
        dated_df.distinct(), "tconst", "month", month_changes=row_count()
    ).drop(*CHANGE_ORDER)
    versions_df = closing_df.unionByName(
        ratings.filter(not_null("tconst")), allowMissingColumns=True
    )

    # Each id has at most one row per month here, so hot keys cannot skew the window.
    intervals_df = versions_df.withColumn(
        "until", F.lead("month").over(Window.partitionBy("tconst").orderBy("month"))
    )
    start = F.coalesce(F.array_position(months, F.col("month")), F.lit(1))
    end = F.coalesce(F.array_position(months, F.col("until")), F.size(months) + 1)
    snapshots_df = intervals_df.withColumn(
        "month_start",
        F.explode(F.slice(months, start.cast("int"), (end - start).cast("int"))),
    )
    change_count = F.expr("CASE WHEN month_start = month THEN month_changes ELSE 0 END")
    return snapshots_df.withColumn("change_count", change_count).select(
        *MONTH_END_RATINGS.columns
    )


def _with_state(changes: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return each change with its resulting ``state``: a struct of ``columns``, or null if the title was removed."""
    return changes.select(
        "tconst",
        *CHANGE_ORDER,
        F.when(~F.col("removed"), F.struct(*columns)).alias("state"),
    )


def _snapshot_states(titles: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    snapshot_df = titles.selectExpr(
        "*",
        "false AS removed",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS update_id",
    )
    return _with_state(snapshot_df, columns)
