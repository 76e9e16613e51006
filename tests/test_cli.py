"""End-to-end CLI tests covering gzip exports, stored reports, merges and streaming jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakemart.cli import LIVE_JOBS, main
from lakemart.plans.serving import ServingStore
from lakemart.schemas import DATASETS, FEEDS, RATINGS
from lakemart.sources.tables import Table
from tests.rows import make_dump, episode
from tests.support import list_data_files, collect_tuples, write_export, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


def lakemart(*words: str, **options: object) -> None:
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def raw_dir(odd_dir, tmp_path_factory) -> Path:
    export_dir = tmp_path_factory.mktemp("raw")
    for dataset in DATASETS:
        rows = collect_tuples(pq.read_table(f"{odd_dir}/{dataset.layout.name}.parquet"))
        lines = (
            "\t".join("\\N" if field is None else field for field in row)
            for row in [dataset.columns, *rows]
        )
        write_export(export_dir / dataset.file_name, lines)
    return export_dir


@pytest.fixture(scope="module")
def published(spark, raw_dir, tmp_path_factory) -> dict[str, str]:
    """Return the output directories of a publish that fails between lake writes, fails on load, then succeeds."""
    dirs = {
        name: str(tmp_path_factory.mktemp(name))
        for name in ("lake_dir", "serving_dir", "report_dir")
    }
    original_write = Table._write
    for failing_path in (
        f"{dirs['lake_dir']}/episodes",
        f"{dirs['serving_dir']}/genre_decade_stats",
    ):

        def write_or_fail(table, *args, failing_path=failing_path):
            if table.path == failing_path:
                raise OSError("stopped")
            return original_write(table, *args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="stopped"
        ):
            patch.setattr(Table, "_write", write_or_fail)
            lakemart("publish", raw_dir=raw_dir, series_id="tc0000007", **dirs)
    lakemart("publish", raw_dir=raw_dir, series_id="tc0000007", **dirs)
    return dirs


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*words: str, **options: object):
        lakemart(*words, **options, output_dir=tmp_path / "result")
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_season_trend_requires_series_id(published):
    with pytest.raises(SystemExit, match="--series-id"):
        lakemart("report", "season_trend", serving_dir=published["serving_dir"])


def test_sql_prints_result_rows(published, capsys):
    statement = (
        "SELECT DISTINCT upper(title_type) AS kind FROM titles WHERE title_type = :kind"
    )
    lakemart(
        "sql",
        statement,
        "--bind",
        "kind",
        "movie",
        serving_dir=published["serving_dir"],
    )
    assert "|MOVIE|" in capsys.readouterr().out


@pytest.mark.parametrize("job", LIVE_JOBS)
def test_streaming_job_processes_available_data_and_stops(
    spark, raw_dir, tmp_path, job
):
    store = ServingStore(spark, str(tmp_path / "serving")).create()
    for feed in FEEDS:
        write_parquet(tmp_path / "landing" / feed.name / "no-news.parquet", feed, [])
    dirs = {
        "landing_dir": tmp_path / "landing",
        "serving_dir": store.folder,
        "raw_dir": raw_dir,
    }
    lakemart("stream", job, files_per_batch=1, **dirs)
    assert list(Path(store.folder).glob("_state/*/checkpoint/commits/0"))
    assert not spark.streams.active


def test_ingest(tmp_path):
    write_export(
        tmp_path / "landing" / RATINGS.name / "a.tsv.gz", ["header", "t1\t7\t5"]
    )
    lakemart("ingest", landing_dir=tmp_path / "landing", table_dir=tmp_path / "tables")
    (data_file,) = list_data_files(tmp_path / "tables" / RATINGS.layout.name)
    assert collect_tuples(pq.read_table(data_file)) == [("t1", "7", "5", "a.tsv.gz")]


def test_fold_arrange_series_and_series_lookup_commands(spark, tmp_path, result_of):
    store = ServingStore(spark, str(tmp_path / "serving")).create()
    episodes_df = make_dump(
        spark, episodes=[episode("e1", "s1"), episode("e2", "s2")]
    ).wide_episodes
    store.episodes.take_changes(episodes_df.select("episode_tconst"), episodes_df)
    lakemart("fold", serving_dir=store.folder)
    assert spark.read.parquet(store.episodes.path).count() == 2
    lakemart("arrange-series", serving_dir=store.folder, files=2)
    assert collect_tuples(
        result_of("series", "s2", serving_dir=store.folder).select("episode_tconst")
    ) == [("e2",)]
