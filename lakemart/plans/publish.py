"""End-to-end pipeline from raw files to the six report tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.plans import reports
from lakemart.plans.lake import build_lake
from lakemart.plans.serving import ServingStore, build_marts
from lakemart.runtime import run_concurrently
from lakemart.schemas import RATING_COLUMNS, Layout
from lakemart.sources.tables import Table


@dataclass(frozen=True)
class Report:
    """A report's output schema and the function that builds it from a serving store and a series id."""

    columns: dict[str, str]
    make: Callable[[ServingStore, str], DataFrame]
    rating_column: str = "avg_rating"


REPORTS = {
    "top_movies_per_decade": Report(
        {
            "decade": "int",
            "tconst": "string",
            "primary_title": "string",
            **RATING_COLUMNS,
        },
        lambda store, series_id: reports.top_movies_per_decade(store.titles.read()),
        rating_column="average_rating",
    ),
    "rating_trend": Report(
        {
            "title_type": "string",
            "decade": "int",
            "avg_rating": "double",
            "title_count": "bigint",
        },
        lambda store, series_id: reports.rating_trend(store.titles.read()),
    ),
    "genre_popularity": Report(
        {"genre": "string", "titles": "bigint", "avg_rating": "double"},
        lambda store, series_id: reports.genre_popularity(store.rollup.read()),
    ),
    "best_series": Report(
        {
            "series_title": "string",
            "episode_count": "bigint",
            "avg_episode_rating": "double",
            "total_votes": "bigint",
        },
        lambda store, series_id: reports.best_series(store.episodes.read()),
        rating_column="avg_episode_rating",
    ),
    "season_trend": Report(
        {"season_number": "int", "avg_rating": "double", "episode_count": "bigint"},
        lambda store, series_id: reports.season_trend(store.episodes.read(), series_id),
    ),
    "runtime_buckets": Report(
        {"runtime_bucket": "string", "avg_rating": "double", "title_count": "bigint"},
        lambda store, series_id: reports.runtime_buckets(store.titles.read()),
    ),
}


def get_report_table(spark: SparkSession, report_dir: str, name: str) -> Table:
    return Table(spark, report_dir, Layout(name, REPORTS[name].columns))


def store_reports(
    store: ServingStore, report_dir: str, series_id: str
) -> dict[str, int]:
    """Rebuild and overwrite every report in ``report_dir`` from the serving tables and return their row counts."""

    def write_report(name: str) -> int:
        return get_report_table(store.spark, report_dir, name).replace(
            REPORTS[name].make(store, series_id)
        )

    return dict(
        zip(
            REPORTS,
            run_concurrently(
                store.spark, *(partial(write_report, name) for name in REPORTS)
            ),
        )
    )


def publish_reports(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str,
    serving_dir: str,
    report_dir: str,
    series_id: str,
) -> dict[str, int]:
    """Build the lake, load the serving store and write the reports, using ``series_id`` for the season trend.

    Every stage overwrites its previous output, so a restart does not create duplicates.
    """
    build_lake(spark, raw_dir, lake_dir)
    build_marts(spark, lake_dir, serving_dir)
    return store_reports(ServingStore(spark, serving_dir), report_dir, series_id)


def summarize_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return the row count and min/max rating of each stored report."""

    def summarize_report(name: str) -> DataFrame:
        rating = F.col(REPORTS[name].rating_column).cast("double")
        report_df = get_report_table(spark, report_dir, name).read()
        return report_df.select(
            F.lit(name).alias("report"),
            row_count().alias("row_count"),
            F.min(rating).alias("min_rating"),
            F.max(rating).alias("max_rating"),
        )

    return reduce(DataFrame.union, map(summarize_report, REPORTS))
