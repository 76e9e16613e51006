"""The general operators against plain or brute-force versions, with keys that count as hot."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.operators.dedupe import deduplicate_by_max
from lakemart.operators.graph import connected_components, resolve_roots
from lakemart.operators.intervals import assign_run_ids
from lakemart.operators.joins import JoinSide
from lakemart.operators.neighbours import find_nearest_neighbours
from lakemart.operators.ordered import OrderedGroups
from lakemart.operators.similarity import find_similar_texts
from lakemart.operators.skew import spread_join
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture(scope="module")
def skewed(strained):
    """A third of the rows have key 0, a third have none, and the rest have one of forty."""
    random = Random(1)
    keys = (random.choice([0, None, random.randrange(40)]) for _ in range(600))
    rows = [
        (number, key, random.choice([None, *range(9)]))
        for number, key in enumerate(keys)
    ]
    return create_df(strained, "id int, key int, value int", rows)


def largest_partition_fraction(rows) -> float:
    sizes = Counter(
        task
        for task, _ in collect_tuples(
            rows.select(F.spark_partition_id(), F.hash(*rows.columns))
        )
    )
    return max(sizes.values()) / sizes.total()


def test_the_greatest_row_is_kept_whole(spark):
    rows = create_df(
        spark,
        "a int, key int, b int",
        [(9, 1, 1), (2, 1, 2), (1, 1, 2), (9, 1, None), (1, None, 1)],
    )
    assert_same_rows(
        deduplicate_by_max(rows, ["key"], ["b"], copies=F.count("*")),
        [(2, 1, 2, 4), (1, None, 1, 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_spread_join_equals_a_plain_one(strained, skewed, how):
    labels = [
        (0, "again"),
        (None, "no key"),
        (99, "unused"),
        *((key, str(key)) for key in range(0, 40, 2)),
    ]
    table = create_df(strained, "key int, label string", labels)
    assert_same_rows(
        spread_join(skewed, table, "key", ["id"], how), skewed.join(table, "key", how)
    )


def test_a_spread_join_refuses_to_keep_unmatched_rows_of_the_table(skewed):
    with pytest.raises(ValueError, match="full"):
        spread_join(skewed, skewed, "key", ["id"], "full")


def test_one_key_with_all_the_rows_is_shared_among_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.lakemart.hotGroupRows", "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = session.range(20_000).selectExpr("id", "least(id, 0) AS key")
    table = session.range(5).selectExpr("id AS key", "id AS label")
    ordered = OrderedGroups.of(rows, ["key"], ["id"])

    assert largest_partition_fraction(rows.join(table, "key")) == 1
    assert largest_partition_fraction(spread_join(rows, table, "key", ["id"])) < 0.3
    assert (
        largest_partition_fraction(ordered.with_running("sum", F.sum, "id").rows())
        < 0.3
    )
    assert (
        largest_partition_fraction(
            ordered.with_nearby(
                1, lambda window: {"before": F.lag("id").over(window)}
            ).rows()
        )
        < 0.3
    )


@pytest.mark.parametrize(
    ("keys", "label", "small"),
    [(3, "a", True), (31, "a", False), (3, "a" * 1000, False)],
)
def test_a_side_is_broadcast_only_if_its_rows_are_few_and_short(
    strained, skewed, keys, label, small
):
    table = create_df(
        strained, "key int, label string", [(key, label) for key in range(keys)]
    )
    side = JoinSide(table)
    plain = side.join_to(skewed, "key", "left")
    spread = side.join_to_skewed(skewed, "key", ["id"])
    assert (
        ("Broadcast" in get_physical_plan(plain))
        == ("_salt" not in get_physical_plan(spread))
        == small
    )
    for joined in (plain, spread):
        assert_same_rows(joined, skewed.join(table, "key", "left"))
    matching = skewed.join(table, "key", "left_semi").select(skewed.columns)
    assert_same_rows(side.narrow(skewed, "key"), matching if small else skewed)
    assert_same_rows(side.look_up(skewed, "key"), matching)


@pytest.mark.parametrize("keys", [0, 3, 1500])
def test_a_lookup_gives_the_same_columns_for_any_number_of_keys(spark, keys):
    table = spark.range(2000).selectExpr("-id AS value", "id AS key")
    assert_same_rows(
        JoinSide(spark.range(keys).toDF("key")).look_up(table, "key"),
        table.filter(f"key < {keys}"),
    )


def test_ordered_groups_equal_plain_windows(skewed):
    def nearby(window):
        return {
            "before": F.lag("id", 2).over(window),
            "after": F.lead("id").over(window),
            "mean": F.avg("value").over(window.rowsBetween(-4, 0)),
        }

    rows = skewed.fillna({"key": -1})
    window = Window.partitionBy("key").orderBy("value", "id")
    groups = (
        OrderedGroups.of(rows, ["key"], ["value", "id"])
        .with_position("place")
        .with_nearby(4, nearby)
    )
    expected = rows.withColumns(
        {"place": F.row_number().over(window), **nearby(window)}
    )
    for aggregate, column in ((F.sum, "value"), (F.min, "id"), (F.max, "id")):
        groups = groups.with_running(aggregate.__name__, aggregate, column)
        expected = expected.withColumn(
            aggregate.__name__, aggregate(column).over(window)
        )
    assert_same_rows(groups.rows(), expected)


def test_spans_join_across_a_pause_of_exactly_the_gap(spark):
    minutes = [(0, 100), (10, 20), (10, 20), (130, 130), (161, 170), (200, 200)]
    spans = [
        ("k", make_timestamp(start), make_timestamp(end)) for start, end in minutes
    ]
    spans = create_df(
        spark, "key string, started_at timestamp, ended_at timestamp", spans
    )
    runs = assign_run_ids(spans, ["key"], timedelta(minutes=30)).orderBy("started_at")
    assert [run for (run,) in collect_tuples(runs.select("run"))] == [0, 0, 0, 0, 1, 1]


def test_long_chains_reach_their_root_and_rings_never_do(strained):
    chain = {node: node - 1 for node in range(1, 41)}
    siblings = dict.fromkeys(range(100, 130), 20)
    rings = {200: 200, 201: 202, 202: 203, 203: 201, 204: 203, 205: 204}
    links = create_df(
        strained, "node int, parent int", (chain | siblings | rings).items()
    )
    assert_same_rows(
        resolve_roots(links),
        [
            *((n, 0, n) for n in chain),
            *((n, 0, 21) for n in siblings),
            *((n, None, None) for n in rings),
        ],
    )


def test_components_of_paths_stars_and_pairs(strained):
    path, star = range(400), range(1000, 1200)
    pairs = [(node, node + 1) for node in range(2000, 2020, 2)]
    edges = [
        *zip(path, path[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
        (3000, 3000),
        (3001, None),
    ]
    components = {}
    for node, component in collect_tuples(
        connected_components(create_df(strained, "a int, b int", edges))
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(path),
        list(star),
        *map(list, pairs),
    ]


def test_similar_texts_are_true_pairs_and_nearly_all_of_them(strained):
    random, texts = Random(2), set()
    for _ in range(40):
        stem = random.choices("abcdefghij", k=random.randrange(12, 60))
        for place in random.sample(range(len(stem)), 8):
            texts.add(
                (random.randrange(2), "".join([*stem[:place], "z", *stem[place + 1 :]]))
            )

    true_pairs = set()
    for (block, one), (other_block, other) in combinations(sorted(texts), 2):
        a, b = (
            {text[start : start + 3] for start in range(len(text) - 2)}
            for text in (one, other)
        )
        if block == other_block and len(a & b) / len(a | b) >= 0.7:
            true_pairs.add((block, one, other, len(a & b) / len(a | b)))

    found = collect_tuples(
        find_similar_texts(create_df(strained, "block int, text string", texts), 0.7)
    )
    assert set(found) <= true_pairs
    assert len(set(found)) == len(found) >= 0.99 * len(true_pairs) > 200


def test_neighbours_equal_those_of_comparing_all_pairs(strained):
    random = Random(3)
    popularity = {item: random.randrange(5) for item in range(60)}
    traits = {item: {0, *random.sample(range(1, 40), 3)} for item in popularity}
    rows = [
        (item, popularity[item], trait, float(trait // 2), 0)
        for item in traits
        for trait in traits[item]
    ]
    rows = create_df(
        strained, "item int, popularity int, trait int, score double, kind int", rows
    )

    ranked = sorted(
        (a, -(max(traits[a] & traits[b]) // 2), -popularity[b], b)
        for a, b in permutations(traits, 2)
    )
    expected = [
        (a, b, place % 59 + 1)
        for place, (a, _, _, b) in enumerate(ranked)
        if place % 59 < 10
    ]
    assert_same_rows(
        find_nearest_neighbours(rows, 10).select("item", "neighbour", "rank"), expected
    )


def test_a_path_that_takes_many_passes_is_one_component(spark):
    labels = connected_components(
        spark.range(30_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert [row["count"] for row in labels.groupBy("component").count().collect()] == [
        30_001
    ]
