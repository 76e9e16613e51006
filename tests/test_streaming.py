"""Tests for streaming jobs with late, duplicate and out-of-order updates, and a failure injected into every batch."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lakemart.operators.joins import JoinSide
from lakemart.plans.serving import ServingStore
from lakemart.schemas import (
    BASICS,
    EPISODE_UPDATES,
    RATING_UPDATES,
    RATINGS,
    TITLE_UPDATES,
    Layout,
)
from lakemart.sources.state import KeyedState
from lakemart.streaming.alerts import RatingBursts, RatingSwings
from lakemart.streaming.exports import ExportIngest
from lakemart.streaming.job import FeedJob
from lakemart.streaming.premieres import FirstRatings
from lakemart.streaming.ratings import DailyActivity, LatestRatings
from lakemart.streaming.serving import GenreRollup, TitleUpserts
from tests.rows import (
    make_update,
    make_deletion,
    make_dump,
    episode,
    rating,
    make_rating_update,
    title,
)
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    get_physical_plan,
    write_export,
    write_parquet,
)


class CrashRecoveryHarness:
    """Write updates to the landing directory, fail the job before the batch commits, and resume with a new instance."""

    def __init__(self, landing_dir: Path, new_job: Callable[[], FeedJob]):
        self.landing_dir = landing_dir
        self.new_job = new_job
        self.numbers = count()

    def __call__(
        self, ratings: Sequence = (), titles: Sequence = (), episodes: Sequence = ()
    ) -> DataFrame:
        for feed, rows in (
            (RATING_UPDATES, ratings),
            (TITLE_UPDATES, titles),
            (EPISODE_UPDATES, episodes),
        ):
            if rows:
                write_parquet(
                    self.landing_dir / feed.name / f"{next(self.numbers)}.parquet",
                    feed,
                    rows,
                )

        failing_job = self.new_job()
        restarted_job = self.new_job()

        def apply_and_crash(batch_df: DataFrame, batch_id: int) -> None:
            type(failing_job).apply(failing_job, batch_df, batch_id)
            raise OSError("power cut")

        failing_job.apply = apply_and_crash
        with pytest.raises(StreamingQueryException, match="OSError: power cut"):
            failing_job.catch_up(str(self.landing_dir))
        restarted_job.catch_up(str(self.landing_dir))
        return restarted_job.result()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "live")


@pytest.fixture
def deliveries_to(spark, tmp_path, folder) -> Callable[..., CrashRecoveryHarness]:
    return lambda job_cls, *args: CrashRecoveryHarness(
        tmp_path / "landing", partial(job_cls, spark, folder, *args)
    )


def test_latest_rating_is_not_overwritten_by_late_or_duplicate_updates(deliveries_to):
    run_batch = deliveries_to(LatestRatings)
    latest_update = make_rating_update(5, "t1", "8", make_timestamp(days=20))
    run_batch(
        [
            latest_update,
            latest_update,
            make_rating_update(6, "t2", "6", make_timestamp()),
            make_rating_update(7, "\\N", "6", make_timestamp()),
        ]
    )
    stale_updates = [
        latest_update,
        make_rating_update(9, "t1", "3", make_timestamp()),
        make_rating_update(4, "t1", "2", make_timestamp(days=20)),
    ]
    result_df = run_batch(
        [*stale_updates, make_rating_update(8, "t2", "n/a", make_timestamp())]
    )
    assert_same_rows(
        result_df,
        [
            ("t1", 8.0, 1000, 5, make_timestamp(days=20), 3),
            ("t2", None, 1000, 8, make_timestamp(), 2),
        ],
    )


def test_late_update_corrects_daily_activity_for_its_event_date(spark, deliveries_to):
    run_batch = deliveries_to(
        DailyActivity,
        make_dump(spark, [title("t1"), title("t2"), title("t3", kind=None)]).titles,
    )
    initial_updates = [
        make_rating_update(1, "t1", "8", make_timestamp()),
        make_rating_update(2, "t3", "n/a", make_timestamp(days=40)),
    ]
    run_batch(initial_updates)
    result_df = run_batch(
        [
            *initial_updates,
            make_rating_update(3, "t1", "6", make_timestamp(1439)),
            make_rating_update(4, "t2", None, make_timestamp(5)),
        ]
    )
    assert_same_rows(
        result_df,
        [
            (date(2025, 1, 1), "movie", 3, 2, 7.0),
            (date(2025, 2, 10), "unknown", 1, 1, None),
        ],
    )


def test_late_update_merges_burst_with_short_session_from_previous_week(deliveries_to):
    def make_updates_at(*minutes: int) -> list[tuple]:
        return [
            make_rating_update(
                minute, "t1", str(minute), make_timestamp(minute, days=5)
            )
            for minute in minutes
        ]

    run_batch = deliveries_to(RatingBursts)
    result_df = run_batch(make_updates_at(-91, -60, -30, 30, 60, 90, 120, 150))
    assert_same_rows(
        result_df,
        [
            (
                "t1",
                make_timestamp(30, days=5),
                make_timestamp(150, days=5),
                5,
                30.0,
                150.0,
            )
        ],
    )
    assert_same_rows(
        run_batch(make_updates_at(0, 45, 60, 181)),
        [
            (
                "t1",
                make_timestamp(-60, days=5),
                make_timestamp(150, days=5),
                9,
                -60.0,
                150.0,
            )
        ],
    )


def test_late_updates_insert_update_and_retract_rating_swings(deliveries_to):
    run_batch = deliveries_to(RatingSwings)
    columns = ["update_id", "previous_rating", "previous_changed_at"]
    initial_updates = [
        make_rating_update(i, f"t{i}", "5", make_timestamp()) for i in (1, 2, 3)
    ]
    swing_updates = [
        make_rating_update(11, "t1", "5.5", make_timestamp(days=30)),
        make_rating_update(12, "t2", "6", make_timestamp(days=30)),
    ]
    assert_same_rows(
        run_batch(initial_updates + swing_updates).select(*columns),
        [(11, 5.0, make_timestamp()), (12, 5.0, make_timestamp())],
    )

    late_rows = [
        (21, "t1", "5.25"),
        (22, "t2", "4"),
        (23, "t3", "9"),
        (24, "t2", "n/a"),
    ]
    result_df = run_batch(
        [
            *swing_updates,
            *(make_rating_update(*row, make_timestamp(days=15)) for row in late_rows),
        ]
    )
    assert_same_rows(
        result_df.select(*columns),
        [
            (22, 5.0, make_timestamp()),
            (12, 4.0, make_timestamp(days=15)),
            (23, 5.0, make_timestamp()),
        ],
    )


def test_first_rating_is_matched_regardless_of_feed_arrival_order(spark, deliveries_to):
    run_batch = deliveries_to(
        FirstRatings, make_dump(spark, episodes=[episode("old")]).episodes
    )
    rating_rows = [
        (1, "e1", "8", make_timestamp(days=7)),
        (2, "e2", "6", make_timestamp(days=10)),
        (3, "e3", "5", make_timestamp(days=2)),
    ]
    episode_rows = [
        (1, episode("e2"), make_timestamp(days=9)),
        (2, episode("e3"), make_timestamp()),
        (3, episode("old"), make_timestamp()),
    ]
    result_df = run_batch(
        [make_rating_update(*row) for row in rating_rows],
        episodes=[make_update(*row) for row in episode_rows],
    )
    assert_same_rows(
        result_df,
        [
            ("e2", "s1", make_timestamp(days=9), make_timestamp(days=10), 6.0),
            ("e3", "s1", make_timestamp(), make_timestamp(days=2), 5.0),
        ],
    )

    episode_rows = [
        (4, episode("e1"), make_timestamp()),
        (5, episode("e2", "s2"), make_timestamp(-1, days=3)),
        (6, episode("e4", None), make_timestamp()),
    ]
    result_df = run_batch(
        [make_rating_update(4, "e3", "9", make_timestamp())],
        episodes=[make_update(*row) for row in episode_rows],
    )
    assert_same_rows(
        result_df,
        [
            ("e1", "s1", make_timestamp(), make_timestamp(days=7), 8.0),
            ("e2", "s2", make_timestamp(-1, days=3), None, None),
            ("e3", "s1", make_timestamp(), make_timestamp(), 9.0),
        ],
    )


def test_only_newer_update_restores_deleted_or_rejected_title(
    spark, folder, deliveries_to
):
    dump = make_dump(spark, map(title, ["t1", "t2", "t3"]), [rating("t4")])
    table = ServingStore(spark, folder).titles.create()
    table.append(dump.serving_titles)
    run_batch = deliveries_to(TitleUpserts, dump.ratings)

    removal_updates = [
        make_deletion(1, "t1", make_timestamp(10)),
        make_deletion(2, "t2", make_timestamp(10)),
        make_update(3, title("t3", year="-1"), make_timestamp(10)),
    ]
    assert run_batch(titles=removal_updates).isEmpty()
    assert_same_rows(table.refused.read().select("tconst"), [("t3",)])

    edits = [
        (title("t1"), make_timestamp(9)),
        (title("t2"), make_timestamp(11)),
        (title("t3", year="2001"), make_timestamp(11)),
        (title("t4"), make_timestamp()),
    ]
    result_df = run_batch(
        titles=[
            make_update(update_id, *edit) for update_id, edit in enumerate(edits, 4)
        ]
    )
    expected = [("t2", 1990, 0), ("t3", 2000, 0), ("t4", 1990, 1)]
    assert_same_rows(result_df.select("tconst", "decade", "has_rating"), expected)
    assert table.refused.read().isEmpty()


def test_genre_rollup_aggregates_only_latest_ratings(spark, deliveries_to):
    dump = make_dump(
        spark,
        [title("t1"), title("t2"), title("t3", genres="War")],
        [rating("t1"), rating("t3")],
    )
    run_batch = deliveries_to(GenreRollup, dump.serving_titles)
    run_batch(
        [
            make_rating_update(1, "t1", "9", make_timestamp(10)),
            make_rating_update(2, "t3", None, make_timestamp()),
        ]
    )
    result_df = run_batch(
        [
            make_rating_update(update_id, tconst, "6", make_timestamp())
            for update_id, tconst in enumerate(["t1", "t2", "t9"], 3)
        ]
    )
    assert_same_rows(result_df, [("Drama", 1990, 2, 7.5, 2000)])


def test_each_export_is_ingested_exactly_once(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    write_export(
        landing_dir / RATINGS.name / "a +%41.tsv.gz",
        ["header", "t1\t7\t5", "t1\t7\t5", "", "\\N\t7"],
    )
    ExportIngest(spark, folder).run(str(landing_dir))
    write_export(landing_dir / RATINGS.name / "b.tsv.gz", ["header", "t2\t7\t5"])
    for part in ("0.gz", "1.gz"):
        write_export(landing_dir / BASICS.name / "large" / part, ["header", "t1"])
    for _ in range(2):
        ExportIngest(spark, folder).run(str(landing_dir))
    assert_same_rows(
        ExportIngest(spark, folder).result(),
        [
            ("ratings", "a +%41.tsv.gz", 3, 1, 2),
            ("ratings", "b.tsv.gz", 1, 1, 0),
            ("basics", "large", 2, 1, 16),
        ],
    )


def test_bucketed_table_rejects_different_bucket_count(spark, folder):
    LatestRatings(spark, folder, buckets=4)
    with pytest.raises(ValueError, match="other columns"):
        LatestRatings(spark, folder, buckets=8)


def test_keyed_state_skips_batches_before_latest_snapshot(spark, folder):
    layout = Layout("counts", {"key": "int", "value": "int"})
    state = KeyedState(spark, folder, layout, "key", snapshot_every=2)
    for batch_id in (0, 1, 1, 2):
        state.update(
            batch_id, create_df(spark, layout.ddl, [(-1, batch_id), (batch_id, 0)])
        )
    assert_same_rows(state.before(1), [(-1, 0), (0, 0)])
    assert_same_rows(state.before(3), [(-1, 2), (0, 0), (1, 0), (2, 0)])
    assert not any("batch_id=0" in path for path in state.before(3).inputFiles())


def test_small_key_lookup_is_pushed_down_to_snapshot_scan(spark, folder):
    state = KeyedState(spark, folder, Layout("counts", {"key": "int"}), "key")
    state.start_with(create_df(spark, "key int", zip(range(100))))
    matched_df = state.before(
        0, JoinSide(create_df(spark, "key int", [(7,), (None,), (700,)]))
    )
    assert_same_rows(matched_df, [(7,)])
    assert "In(key, [7,700])" in get_physical_plan(matched_df)


def test_late_update_rereads_history_only_for_affected_title(spark, folder):
    job = RatingSwings(spark, folder)
    days = [0, 14, 28]
    history = [
        make_rating_update(day + i, f"t{i}", "5", make_timestamp(days=day))
        for day in days
        for i in (1, 2)
    ]
    job.apply(create_df(spark, RATING_UPDATES.ddl, history), 0)
    titles = create_df(
        spark,
        "tconst string, since date",
        [("t1", date(2024, 12, 30)), ("t2", date(2025, 1, 27))],
    )
    assert_same_rows(
        job._logged_since(JoinSide(titles), 1).groupBy("tconst").count(),
        [("t1", 3), ("t2", 1)],
    )
