"""Tests for change feed upserts, title history and vote campaign detection."""

import pytest
from pyspark.sql import functions as F

from lakemart.changes import campaigns, history, upserts
from lakemart.changes.feeds import (
    clean_rating_changes,
    read_rating_changes,
    clean_title_changes,
)
from lakemart.changes.rollup import IncrementalRollup
from lakemart.plans.compaction import compact_lake
from lakemart.plans.dump import Dump
from lakemart.plans.lake import Lake
from lakemart.schemas import EPISODE_UPDATES, RATING_UPDATES, TITLE_UPDATES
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
    list_data_files,
    create_df,
    collect_tuples,
)


@pytest.fixture
def dump(spark):
    titles = [
        title("m1"),
        title("m2", year="1950"),
        title("s1", "Series", kind="tvSeries"),
        title("v1", kind="video"),
    ]
    episodes = [episode("e1"), episode(None), episode("e3", "x")]
    return make_dump(spark, titles, [rating("m1"), rating("new", "6")], episodes)


@pytest.fixture
def lake(spark, tmp_path, dump) -> Lake:
    lake = Lake(spark, str(tmp_path))
    lake.write(dump)
    return lake


def test_upsert_titles_updates_inserts_and_deletes_idempotently(spark, lake, dump):
    changes = [
        make_update(1, title("m1", year="2001"), make_timestamp()),
        make_deletion(2, "m2", make_timestamp()),
        make_update(3, title("new"), make_timestamp()),
    ]
    unaffected_files = list_data_files(f"{lake.titles.path}/title_type=video")
    for _ in range(2):
        upserts.upsert_titles(
            lake, create_df(spark, TITLE_UPDATES.ddl, changes), dump.ratings
        )
        assert_same_rows(
            lake.titles.read().select("tconst", "decade", "average_rating"),
            [
                ("m1", 2000, 7.5),
                ("new", 1990, 6.0),
                ("s1", 1990, None),
                ("v1", 1990, None),
            ],
        )
    assert list_data_files(f"{lake.titles.path}/title_type=video") == unaffected_files


def test_upserted_rating_survives_stale_updates_title_edits_and_compaction(
    spark, lake, dump
):
    def upsert_rating(*fields) -> int:
        return upserts.upsert_ratings(
            lake, create_df(spark, RATING_UPDATES.ddl, [make_rating_update(*fields)])
        )

    assert upsert_rating(1, "m1", "9", make_timestamp(10)) == 1
    assert (
        upsert_rating(1, "m1", "9", make_timestamp(10))
        == upsert_rating(2, "m1", "2", make_timestamp(5))
        == 0
    )
    title_update = make_update(1, title("m1", "Renamed"), make_timestamp(20))
    upserts.upsert_titles(
        lake, create_df(spark, TITLE_UPDATES.ddl, [title_update]), dump.ratings
    )
    lake.titles.append(make_dump(spark, [title("m3")]).wide_titles)
    assert (
        compact_lake(spark, lake.folder).filter("files_after < files_before").count()
        == 1
    )

    stored_df = lake.titles.read_stored().filter("tconst = 'm1'")
    assert collect_tuples(
        stored_df.select("primary_title", "average_rating", "rated_at")
    ) == [("Renamed", 9.0, make_timestamp(10))]


def test_series_year_change_propagates_to_all_episodes(spark, lake, dump):
    feeds = (
        create_df(
            spark,
            TITLE_UPDATES.ddl,
            [make_update(1, title("s1", "Reborn", year="2010"), make_timestamp())],
        ),
        create_df(
            spark,
            EPISODE_UPDATES.ddl,
            [make_update(1, episode("e3", None), make_timestamp())],
        ),
        create_df(
            spark,
            RATING_UPDATES.ddl,
            [make_rating_update(1, "e1", "8", make_timestamp())],
        ),
    )
    for _ in range(2):
        upserts.upsert_episodes(lake, dump.titles, dump.ratings, *feeds)
        assert_same_rows(
            lake.episodes.read().select(
                "episode_tconst", "series_title", "decade", "average_rating"
            ),
            [("e1", "Reborn", 2010, 8.0), (None, "Reborn", 2010, None)],
        )


def test_rollup_applies_batches_in_order_exactly_once(spark, tmp_path, dump):
    rollup = IncrementalRollup(spark, str(tmp_path))
    empty_ratings_df = create_df(spark, RATING_UPDATES.ddl, [])
    updates_df = create_df(
        spark,
        TITLE_UPDATES.ddl,
        [
            make_deletion(1, "m1", make_timestamp()),
            make_update(2, title("new", genres="War"), make_timestamp()),
        ],
    )
    with pytest.raises(ValueError, match="no start"):
        rollup.apply(0, updates_df, empty_ratings_df)
    rollup.start(dump.titles, dump.ratings)
    with pytest.raises(ValueError, match="cannot follow"):
        rollup.apply(1, updates_df, empty_ratings_df)
    for _ in range(2):
        rollup.apply(0, updates_df, empty_ratings_df)
        assert collect_tuples(rollup.table.read()) == [("War", 1990, 1, 6.0, 1000)]


def test_history_skips_noop_updates_and_leaves_gaps_for_deletes(spark):
    changes = [
        make_update(
            1, title("t1", runtime=" 90", original="Untracked"), make_timestamp(1)
        ),
        make_update(2, title("t1", "Overruled"), make_timestamp(2)),
        make_deletion(3, "t1", make_timestamp(2)),
        make_update(4, title("t1"), make_timestamp(3)),
    ]
    changes = clean_title_changes(create_df(spark, TITLE_UPDATES.ddl, changes))
    versions_df = history.title_history(
        make_dump(spark, [title("t1"), title("t2")]).titles, changes
    )
    assert_same_rows(
        versions_df.select("tconst", "version_no", "valid_from", "valid_to"),
        [
            ("t1", 1, None, make_timestamp(2)),
            ("t1", 2, make_timestamp(3), None),
            ("t2", 1, None, None),
        ],
    )


@pytest.fixture(scope="module")
def voting(spark):
    """Simulate 60 days of five daily votes at 7.0, plus a one-hour spike with the given mean rating on day 30."""
    spikes = {
        "bombed": (100, 1.5),
        "boosted": (100, 10),
        "premiere": (100, 7),
        "quiet": (0, 0),
    }
    snapshots = [
        ("corrected", "7.0", make_timestamp(days=1), "1005"),
        ("corrected", "4.0", make_timestamp(days=30), "1010"),
    ]
    for tconst, spike in spikes.items():
        daily_votes = [(make_timestamp(days=day), 5, 7) for day in range(60)]
        votes, rating_sum = 1000, 7000
        for timestamp, added_votes, mean in sorted(
            daily_votes
            + [(make_timestamp(600 + 10 * step, days=30), *spike) for step in range(6)]
        ):
            votes = votes + added_votes
            rating_sum = rating_sum + added_votes * mean
            snapshots.append(
                (tconst, f"{rating_sum / votes:.1f}", timestamp, str(votes))
            )

    title_ids = [*spikes, "corrected"]
    dump = make_dump(
        spark, map(title, title_ids), [rating(tconst, "7.0") for tconst in title_ids]
    )
    feed_df = create_df(
        spark,
        RATING_UPDATES.ddl,
        [make_rating_update(i, *row) for i, row in enumerate(snapshots)] * 2,
    )
    changes_df = clean_rating_changes(feed_df)
    return campaigns.vote_campaigns(changes_df, dump.ratings, dump.titles), changes_df


def test_flags_one_sided_vote_spikes_but_not_premieres_or_corrections(voting):
    campaigns_df, _ = voting
    spike_window = make_timestamp(600, days=30), make_timestamp(650, days=30)
    assert_same_rows(
        campaigns_df.select(
            "tconst", "direction", "started_at", "ended_at", "votes_added"
        ),
        [("bombed", "down", *spike_window, 600), ("boosted", "up", *spike_window, 600)],
    )


def test_removing_campaign_votes_restores_rating(voting):
    adjusted_rows = campaigns.remove_campaign_votes(*voting).collect()
    assert len(adjusted_rows) == 2
    for row in adjusted_rows:
        assert abs(row.average_rating - 7) > 0.5
        assert (row.adjusted_rating, row.adjusted_votes) == (
            pytest.approx(7, abs=0.15),
            1300,
        )


def test_detects_campaign_regardless_of_sampling_interval(spark):
    """Use synthetic data: 20 votes per hour at 7.0 for 30 days, plus 6000 votes within one hour on day 15."""
    start, snapshots = 15 * 1440 + 607, []
    cases = {
        f"{mean} every {interval}": (mean, interval)
        for mean in (1, 7)
        for interval in (1440, 120, 60, 1)
    }
    for tconst, (mean, interval) in cases.items():
        for minute in {
            *range(0, 30 * 1440 + 1, interval),
            *range(start + 10, start + 61, 10),
        }:
            baseline_votes = 7000 + minute // 3
            spike_votes = 100 * min(max(minute - start, 0), 60)
            votes = baseline_votes + spike_votes
            rating_sum = 7 * baseline_votes + mean * spike_votes
            snapshots.append(
                (
                    tconst,
                    f"{rating_sum / votes:.1f}",
                    make_timestamp(minute),
                    str(votes),
                )
            )

    dump = make_dump(
        spark, map(title, cases), [rating(tconst, "7.0", "7000") for tconst in cases]
    )
    feed_df = create_df(
        spark,
        RATING_UPDATES.ddl,
        [make_rating_update(i, *row) for i, row in enumerate(snapshots)],
    )
    campaigns_df = campaigns.vote_campaigns(
        clean_rating_changes(feed_df), dump.ratings, dump.titles
    )
    periods = collect_tuples(campaigns_df.select("tconst", "started_at", "ended_at"))
    assert sorted(tconst for tconst, _, _ in periods) == sorted(
        tconst for tconst in cases if cases[tconst][0] == 1
    )
    for _, started_at, ended_at in periods:
        assert make_timestamp(start - 15) <= started_at <= make_timestamp(
            start + 10
        ) and make_timestamp(start + 60) <= ended_at <= make_timestamp(start + 75)
    adjusted_rows = campaigns.remove_campaign_votes(
        campaigns_df, clean_rating_changes(feed_df)
    ).collect()
    assert [row.adjusted_rating for row in adjusted_rows] == pytest.approx(
        [7] * 4, abs=0.15
    )


def test_detects_campaign_on_most_updated_sample_title(spark, sample_dir):
    dump = Dump.from_tables(spark, sample_dir)
    changes_df = read_rating_changes(spark, sample_dir)
    title_stats_df = changes_df.groupBy("tconst").agg(
        F.median("num_votes").alias("votes"), F.count("tconst").alias("readings")
    )
    most_updated = title_stats_df.orderBy(F.desc("readings")).first()
    # Inject a synthetic campaign: one-star votes raise the title's vote count by 25% over six hours.
    progress = (F.unix_seconds("changed_at") - make_timestamp(days=40).timestamp()) / (
        6 * 3600
    )
    injected_votes = F.floor(
        F.least(F.greatest(progress, F.lit(0)), F.lit(1)) * most_updated.votes / 4
    )
    votes = F.col("num_votes") + injected_votes
    rating_sum = F.expr("average_rating * num_votes") + injected_votes
    target_df = changes_df.filter(
        (F.col("tconst") == most_updated.tconst) & (F.col("num_votes") > 0)
    )
    manipulated_df = target_df.withColumns(
        {"average_rating": F.round(rating_sum / votes, 1), "num_votes": votes}
    )

    campaigns_df = campaigns.vote_campaigns(manipulated_df, dump.ratings, dump.titles)
    periods = collect_tuples(
        campaigns_df.select("direction", "started_at", "ended_at", "votes_added")
    )
    assert all(
        direction == "down"
        and make_timestamp(-15, days=40)
        <= started_at
        <= ended_at
        <= make_timestamp(days=41)
        for direction, started_at, ended_at, _ in periods
    )
    assert sum(votes_added for *_, votes_added in periods) == pytest.approx(
        most_updated.votes / 4, rel=0.1
    )
