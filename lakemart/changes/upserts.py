"""Upserts that merge the change feeds into an existing lake without rebuilding it.

Each function takes raw feed rows, writes only the changed rows and returns their count.
Merges are idempotent. These functions do not track which title and episode changes were
already merged; ``lakemart.changes.refresh`` does, and so accepts out-of-order batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.changes.feeds import (
    clean_episode_changes,
    get_latest_changes,
    clean_rating_changes,
    clean_title_changes,
)
from lakemart.functions import not_null
from lakemart.operators.bitmaps import KeyFilter, prefilter_by_keys
from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import spread_join
from lakemart.plans.enrich import (
    EPISODE_TITLE_MAPPING,
    EPISODE_RATING_MAPPING,
    SERIES_MAPPING,
    enrich_episodes,
)
from lakemart.plans.lake import Lake
from lakemart.runtime import run_concurrently, checkpoint_dataframe
from lakemart.schemas import RATING_COLUMNS, RATING_LINEAGE_COLUMNS, TITLE_COLUMNS


def upsert_titles(lake: Lake, title_feed: DataFrame, ratings: DataFrame) -> int:
    """Insert, update and delete titles. Ratings come from ``ratings``, unless a newer one was already merged."""
    table = lake.titles.recover()
    rating_struct = F.struct(*RATING_LINEAGE_COLUMNS, *RATING_COLUMNS)
    null_lineage = {
        name: F.lit(None).cast(data_type)
        for name, data_type in RATING_LINEAGE_COLUMNS.items()
    }
    latest_changes = JoinSide(
        get_latest_changes(clean_title_changes(title_feed), "tconst")
    )
    ratings, rerated_titles = prefilter_by_keys(
        latest_changes,
        "tconst",
        ratings,
        table.read_stored().filter(not_null("rated_at")),
    )
    base_ratings = ratings.withColumns(null_lineage).select(
        "tconst", rating_struct.alias("dumped")
    )
    merged_ratings = rerated_titles.select("tconst", rating_struct.alias("merged"))

    joined = latest_changes.rows.join(base_ratings, "tconst", "left").join(
        merged_ratings, "tconst", "left"
    )
    changed_titles = checkpoint_dataframe(
        _with_newer_rating(joined, "dumped", "merged", "removed")
    )
    return table.merge(
        changed_titles.select("tconst"), changed_titles.filter("NOT removed")
    )


def upsert_ratings(lake: Lake, rating_feed: DataFrame) -> int:
    """Update stored titles with their latest rating and votes, including nulls. Stale changes are ignored."""
    table = lake.titles.recover()
    incoming_rating = F.struct(
        F.expr("changed_at AS rated_at"),
        F.expr("update_id AS rating_update_id"),
        *RATING_COLUMNS
    )
    latest_changes = JoinSide(
        get_latest_changes(clean_rating_changes(rating_feed), "tconst").select(
            "tconst", incoming_rating.alias("incoming")
        )
    )
    (stored_titles,) = prefilter_by_keys(latest_changes, "tconst", table.read_stored())
    joined = latest_changes.join_to(
        stored_titles.withColumn(
            "stored", F.struct(*RATING_LINEAGE_COLUMNS, *RATING_COLUMNS)
        ),
        "tconst",
        "inner",
    )
    changed_titles = checkpoint_dataframe(
        _with_newer_rating(joined.filter("incoming > stored"), "stored", "incoming")
    )
    return table.merge(changed_titles.select("tconst"), changed_titles)


def upsert_episodes(
    lake: Lake,
    titles: DataFrame,
    ratings: DataFrame,
    title_feed: DataFrame,
    episode_feed: DataFrame,
    rating_feed: DataFrame,
) -> int:
    """Merge the feeds into the denormalized episodes; ``titles`` and ``ratings`` are their cleaned source tables.

    Only episodes with a new or changed series link are rejoined to the source tables. All others keep
    their stored values, except where their own title, their rating or their series has changed.
    """
    title_changes, link_changes = run_concurrently(
        lake.spark,
        lambda: checkpoint_dataframe(
            get_latest_changes(clean_title_changes(title_feed), "tconst")
        ),
        lambda: checkpoint_dataframe(
            get_latest_changes(clean_episode_changes(episode_feed), "episode_tconst")
        ),
    )
    rating_changes = get_latest_changes(clean_rating_changes(rating_feed), "tconst")
    affected_episodes = _filter_affected_episodes(
        lake.episodes.recover().read(), title_changes, clean_rating_changes(rating_feed)
    )
    new_links = link_changes.filter("NOT removed")

    linked_keys = JoinSide(
        new_links.select(
            F.explode(F.array("episode_tconst", "parent_tconst")).alias("tconst")
        )
    )
    relinked_episodes = enrich_episodes(
        new_links, *prefilter_by_keys(linked_keys, "tconst", titles, ratings)
    )
    episodes = (
        relinked_episodes.withColumn("changed", F.lit(True))
        .unionByName(affected_episodes.withColumn("changed", F.lit(False)))
        .join(
            link_changes.selectExpr("episode_tconst", "true AS replaced"),
            "episode_tconst",
            "left",
        )
        .filter("changed OR replaced IS NULL")
    )
    for changes, column_mapping in (
        (title_changes, EPISODE_TITLE_MAPPING),
        (rating_changes, EPISODE_RATING_MAPPING),
    ):
        episodes = _apply_updates(
            episodes.join(
                _to_update_structs(changes, "episode_tconst", column_mapping),
                "episode_tconst",
                "left",
            )
        )
    series_updates = _to_update_structs(title_changes, "parent_tconst", SERIES_MAPPING)
    parent_keys = affected_episodes.select("parent_tconst").union(
        new_links.select("parent_tconst")
    )
    episodes = _apply_updates(
        spread_join(
            episodes,
            series_updates,
            "parent_tconst",
            ["episode_tconst"],
            keys_from=parent_keys,
        )
    )

    changed_episodes = checkpoint_dataframe(episodes.filter("changed"))
    changed_keys = changed_episodes.select("episode_tconst").union(
        link_changes.filter("removed").select("episode_tconst")
    )
    return lake.episodes.merge(changed_keys, changed_episodes)


def _filter_affected_episodes(
    episodes: DataFrame, title_changes: DataFrame, rating_changes: DataFrame
) -> DataFrame:
    """Keep episodes whose title, rating or series changed, without shuffling them. Allows a few false positives."""
    title_keys = title_changes.select("tconst")
    episode_filter, series_filter = run_concurrently(
        episodes.sparkSession,
        lambda: KeyFilter(title_keys.union(rating_changes.select("tconst"))),
        lambda: KeyFilter(title_keys),
    )
    flagged = series_filter.mark(
        episode_filter.mark(episodes, "episode_tconst", "by_own_id"),
        "parent_tconst",
        "by_series",
    )
    return flagged.filter("by_own_id OR by_series").select(episodes.columns)


def _to_update_structs(
    latest_changes: DataFrame, join_key: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return each changed key with a ``news`` struct of new episode values; all fields are null for a delete."""
    not_deleted = (
        ~F.col("removed") if "removed" in latest_changes.columns else F.lit(True)
    )
    update_struct = F.struct(
        *(
            F.when(not_deleted, F.col(source)).alias(target)
            for target, source in column_mapping.items()
        )
    )
    return latest_changes.select(
        F.col("tconst").alias(join_key), update_struct.alias("news")
    )


def _apply_updates(episodes: DataFrame) -> DataFrame:
    """Overwrite columns from the ``news`` struct where it is non-null, and set ``changed`` if any value differs."""
    update_cols = episodes.select("news.*").columns
    current_values = F.struct(*update_cols)
    new_values = F.coalesce("news", current_values)
    is_changed = F.col("changed") | ~new_values.eqNullSafe(current_values)
    return episodes.withColumns(
        {"changed": is_changed, **{name: new_values[name] for name in update_cols}}
    ).drop("news")


def _with_newer_rating(
    titles: DataFrame, left_col: str, right_col: str, *extra_cols: str
) -> DataFrame:
    """Return denormalized titles using the newer of two rating structs."""
    with_rating = titles.select(
        *TITLE_COLUMNS, *extra_cols, F.greatest(left_col, right_col).alias("rating")
    )
    return with_rating.selectExpr(
        *TITLE_COLUMNS,
        *extra_cols,
        "rating.*",
        "rating.average_rating IS NOT NULL AS has_rating"
    )
