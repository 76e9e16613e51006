"""CLI with one subcommand per job. Each handler takes the Spark session, then its options as keyword arguments."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lakemart.changes.refresh import refresh_catalog, upsert_lake
from lakemart.plans.compaction import compact_lake
from lakemart.plans.dump import Dump
from lakemart.plans.lake import Lake, build_lake
from lakemart.plans.publish import REPORTS, publish_reports
from lakemart.plans.reports import type_decade_stats
from lakemart.plans.serving import ServingStore, build_marts
from lakemart.quality.stores import reconcile_titles
from lakemart.registry import QUERIES
from lakemart.runtime import build_session, checkpoint_dataframe
from lakemart.streaming.alerts import RatingBursts, RatingSwings
from lakemart.streaming.exports import ExportIngest
from lakemart.streaming.job import FeedJob
from lakemart.streaming.premieres import FirstRatings
from lakemart.streaming.ratings import DailyActivity, LatestRatings
from lakemart.streaming.serving import GenreRollup, TitleUpserts

FOLDERS = {
    "raw": "folder of the tab-separated exports",
    "lake": "folder of the lake",
    "serving": "folder of the serving store",
    "report": "folder of the stored reports",
    "feed": "folder of the three change feeds, each as <name>.parquet",
    "landing": "folder in which new files arrive, with one subfolder per feed or dataset",
    "table": "folder of the raw tables to append to",
    "data": "folder of the inputs, each as <name>.parquet",
}

# Streaming job factories. Each takes the target serving store and the base dump that the feeds apply to.
LIVE_JOBS: dict[str, Callable[[ServingStore, Dump], FeedJob]] = {
    "latest-ratings": lambda store, dump: LatestRatings(store.spark, store.folder),
    "title-upserts": lambda store, dump: TitleUpserts(
        store.spark, store.folder, checkpoint_dataframe(dump.ratings)
    ),
    "genre-rollup": lambda store, dump: GenreRollup(
        store.spark, store.folder, store.titles.read()
    ),
    "daily-activity": lambda store, dump: DailyActivity(
        store.spark, store.folder, checkpoint_dataframe(dump.titles_with("title_type"))
    ),
    "rating-bursts": lambda store, dump: RatingBursts(store.spark, store.folder),
    "rating-swings": lambda store, dump: RatingSwings(store.spark, store.folder),
    "first-ratings": lambda store, dump: FirstRatings(
        store.spark, store.folder, checkpoint_dataframe(dump.episode_ids)
    ),
}


def report(
    spark: SparkSession, name: str, serving_dir: str, series_id: str | None
) -> DataFrame:
    """Run one of the standard reports on the serving store."""
    if name == "season_trend" and series_id is None:
        raise SystemExit("The report season_trend needs --series-id")
    return REPORTS[name].make(ServingStore(spark, serving_dir), series_id)


def lake_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the mean rating and title count by type and decade directly from the lake."""
    return type_decade_stats(Lake(spark, lake_dir).titles.read())


def search(
    spark: SparkSession, serving_dir: str, genre: str, min_rating: float, min_votes: int
) -> DataFrame:
    """Search the serving titles by genre, minimum rating and minimum vote count."""
    return ServingStore(spark, serving_dir).search(genre, min_rating, min_votes)


def sql(
    spark: SparkSession, serving_dir: str, statement: str, bind: list[list[str]]
) -> DataFrame:
    """Run Spark SQL over the serving tables titles, episodes and genre_decade_stats."""
    return ServingStore(spark, serving_dir).sql(statement, dict(bind))


def reconcile(spark: SparkSession, lake_dir: str, serving_dir: str) -> DataFrame:
    """Compare counts and mean ratings between the lake and the serving store, listing mismatches first."""
    title_dfs = (
        Lake(spark, lake_dir).titles.read(),
        ServingStore(spark, serving_dir).titles.read(),
    )
    return reconcile_titles(*title_dfs).orderBy("agrees", "title_type", "decade")


def fold(spark: SparkSession, serving_dir: str) -> None:
    """Compact merged changes into the serving store's partitions so that plain Parquet readers see them."""
    ServingStore(spark, serving_dir).fold()


def arrange_series(spark: SparkSession, serving_dir: str, files: int) -> None:
    """Cluster the serving episodes into the given number of sorted files and index the files by series."""
    ServingStore(spark, serving_dir).directory.arrange(files)


def series(spark: SparkSession, serving_dir: str, series_id: str) -> DataFrame:
    """List the serving episodes of one series."""
    return ServingStore(spark, serving_dir).directory.lookup(series_id)


def stream(
    spark: SparkSession,
    job: str,
    landing_dir: str,
    serving_dir: str,
    raw_dir: str,
    **pacing: object,
) -> None:
    """Run a streaming job that keeps a serving table up to date from the change feeds."""
    feed_job = LIVE_JOBS[job](
        ServingStore(spark, serving_dir), Dump.from_files(spark, raw_dir)
    )
    feed_job.start(landing_dir, **pacing).awaitTermination()


def ingest(
    spark: SparkSession, landing_dir: str, table_dir: str, every: str | None
) -> None:
    """Append export files to three raw tables as they land, each file exactly once."""
    ExportIngest(spark, table_dir).run(landing_dir, every)


def run(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named check, analysis or model over a folder of Parquet inputs."""
    return QUERIES[name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakemart", description="A Spark lake and serving store for a title catalog."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        summary = action.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}-dir", required=True, metavar="PATH", help=FOLDERS[folder]
            )
        return subparser

    def add_query_command(
        name: str, action: Callable[..., DataFrame], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, *folders)
        subparser.add_argument(
            "--output-dir",
            metavar="PATH",
            help="a new folder for the whole result, as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=200,
            metavar="ROWS",
            help="rows to print without --output-dir",
        )
        return subparser

    def add_streaming_command(
        name: str, action: Callable[..., None], *folders: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, "landing", *folders)
        subparser.add_argument(
            "--every",
            help='keep running, e.g. "10 minutes"; by default, catch up and stop',
        )
        return subparser

    add_command("build-lake", build_lake, "raw", "lake")

    subparser = add_command("build-marts", build_marts, "lake", "serving")
    subparser.add_argument(
        "--append", action="store_true", help="add the lake's rows to the stored ones"
    )
    subparser.add_argument(
        "--database", help="also declare the tables in this database of Spark's catalog"
    )

    subparser = add_command(
        "publish", publish_reports, "raw", "lake", "serving", "report"
    )
    subparser.add_argument(
        "--series-id", required=True, help="the series that season_trend follows"
    )

    subparser = add_query_command("report", report, "serving")
    subparser.add_argument("name", choices=REPORTS)
    subparser.add_argument("--series-id", help="the series that season_trend follows")

    add_query_command("lake-stats", lake_stats, "lake")

    subparser = add_query_command("search", search, "serving")
    subparser.add_argument("--genre", required=True)
    subparser.add_argument("--min-rating", type=float, required=True)
    subparser.add_argument("--min-votes", type=int, required=True)

    subparser = add_query_command("sql", sql, "serving")
    subparser.add_argument("statement")
    subparser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="fills :NAME",
    )

    add_query_command("reconcile", reconcile, "lake", "serving")
    add_command("upsert", upsert_lake, "raw", "feed", "lake")
    add_query_command("compact", compact_lake, "lake")
    add_command("fold", fold, "serving")
    add_command("arrange-series", arrange_series, "serving").add_argument(
        "--files", type=int, required=True
    )
    add_query_command("series", series, "serving").add_argument("series_id")

    subparser = add_command(
        "refresh", refresh_catalog, "raw", "feed", "lake", "serving", "report"
    )
    subparser.add_argument(
        "--series-id", required=True, help="the series that season_trend follows"
    )

    subparser = add_streaming_command("stream", stream, "serving", "raw")
    subparser.add_argument("job", choices=LIVE_JOBS)
    subparser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="FILES",
        help="work off a backlog in batches",
    )

    add_streaming_command("ingest", ingest, "table")
    add_query_command("run", run, "data").add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. DataFrames are printed as a table or written to Parquet; row counts are printed as JSON."""
    options = vars(build_parser().parse_args(argv))
    action, output_dir, max_rows = (
        options.pop(name, None) for name in ("action", "output_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakemart").setLevel(logging.INFO)

    result = action(build_session(), **options)
    if output_dir:
        result.write.parquet(output_dir)
    elif isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    elif result is not None:
        print(json.dumps(result, default=asdict))
