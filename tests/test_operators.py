"""Tests that compare the generic DataFrame operators with brute-force reference results."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from tallymart.functions.amounts import rounded_ratio
from tallymart.operators.components import connected_components
from tallymart.operators.constraints import ConstraintError, enforce
from tallymart.operators.cooccurrence import find_frequent_pairs
from tallymart.operators.joins import semi_join, anti_join
from tallymart.operators.keys import extend_surrogate_keys, assign_surrogate_keys
from tallymart.operators.summaries import fingerprint
from tallymart.operators.versions import collapse_copies, get_latest_rows
from tallymart.schema.table import BIGINT, INT, TEXT, Table, optional, required
from tallymart.sources.literals import create_literal_df
from tests.compare import assert_same_rows, rows_of

SAMPLE_TABLE = Table(
    "things",
    (required("thing_key", BIGINT), required("id", TEXT, 2), optional("size", INT)),
    key=("id",),
    checks={"ck_size": "size > 0"},
    surrogate="thing_key",
)


def test_deduplication_flags_conflicts_only_for_differing_rows(spark):
    duplicates = [("copies", None, "x")] * 3
    swapped = [("swapped", None, "x"), ("swapped", "x", None)]
    shifted = [("shifted", "ab", "c"), ("shifted", "a", "bc")]
    blank = [("blank", "", "x"), ("blank", None, "x")]
    df = create_literal_df(
        spark, duplicates + swapped + shifted + blank, "id string, a string, b string"
    ).repartition(3)
    has_conflict_by_id = dict(
        collapse_copies(df, ["id"]).selectExpr("id", "rival IS NOT NULL").collect()
    )
    assert has_conflict_by_id == {
        "copies": False,
        "swapped": True,
        "shifted": True,
        "blank": True,
    }


def test_get_latest_rows_returns_entire_row_including_nulls(spark):
    changes = [("a", "old", 1, 9), ("a", "tie", 2, 1), ("a", None, 2, 2)]
    df = create_literal_df(spark, changes, "id string, v string, t int, n int")
    assert rows_of(get_latest_rows(df, ["id"], ["t", "n"])) == [("a", None, 2, 2)]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_semi_and_anti_joins_split_rows_by_null_safe_key_match(
    spark, set_option, broadcast_limit
):
    set_option("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    all_rows = [
        (name, number)
        for name in (None, "", *map(str, range(300)))
        for number in (None, 0, 1)
    ]
    join_keys = all_rows[::4] + [("absent", 1)]
    df, keys_df = (
        create_literal_df(spark, rows * 2, "id string, n int")
        for rows in (all_rows, join_keys)
    )
    assert_same_rows(
        semi_join(df, keys_df), [row for row in all_rows * 2 if row in join_keys]
    )
    assert_same_rows(
        anti_join(df, keys_df), [row for row in all_rows * 2 if row not in join_keys]
    )


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(
    spark, set_option
):
    ids_df = spark.range(5000).selectExpr("string(id) AS id")
    ids_by_key = dict(assign_surrogate_keys(ids_df, ["id"], "key").collect())
    set_option("spark.sql.shuffle.partitions", 3)
    assert sorted(ids_by_key) == list(range(1, 5001))
    assert (
        dict(assign_surrogate_keys(ids_df.repartition(7), ["id"], "key").collect())
        == ids_by_key
    )


def test_extend_surrogate_keys_preserves_existing_keys(spark):
    existing_df = create_literal_df(
        spark, [(7, "a"), (9, "gone")], "key long, id string"
    )
    df = create_literal_df(spark, [("a",), ("b",), ("c",)], "id string")
    keys = dict(
        extend_surrogate_keys(df, ["id"], "key", existing_df, after=9)
        .select("id", "key")
        .collect()
    )
    assert keys["a"] == 7 and {keys["b"], keys["c"]} == {10, 11}


def test_enforce_allows_null_in_check_constraint(spark):
    assert (
        enforce(
            create_literal_df(
                spark, [(1, "😀😀", None), (2, "", 1)], SAMPLE_TABLE.schema
            ),
            SAMPLE_TABLE,
        )
        == 2
    )


def test_enforce_reports_all_constraint_violations(spark):
    df = create_literal_df(
        spark,
        [(1, "a", 1), (1, "a", 0), (2, None, 1), (3, "abc", 5)],
        SAMPLE_TABLE.schema,
    )
    with pytest.raises(ConstraintError) as exc_info:
        enforce(df, SAMPLE_TABLE, [create_literal_df(spark, [(0,), (1,)], "size int")])
    expected_violations = [
        "unique:id",
        "unique:thing_key",
        "required:id",
        "length:id",
        "check:ck_size",
        "parent:size",
    ]
    assert exc_info.value.violations == dict.fromkeys(expected_violations, 1)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(120)]
    star_edges = [(500, leaf) for leaf in range(200, 500)]
    random_edges = [
        (rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)
    ]
    edges = [
        edge for edge in chain_edges + star_edges + random_edges if edge[0] != edge[1]
    ]
    expected = []
    for edge in edges:
        overlapping = [group for group in expected if not group.isdisjoint(edge)]
        expected = [group for group in expected if group not in overlapping] + [
            frozenset(edge).union(*overlapping)
        ]

    rows = connected_components(
        create_literal_df(spark, [*edges, *edges[:5], (900, 900)], "a int, b int")
    ).collect()
    groups = {
        frozenset(node for node, label in rows if label == group_id)
        for group_id in {label for _, label in rows}
    }
    assert groups == set(expected) and len(rows) == sum(map(len, expected))


@pytest.mark.parametrize("min_support", [1, 3, 6])
def test_frequent_pairs_match_brute_force_counts(spark, min_support):
    rng = random.Random(min_support)
    sizes = [40, 40, 35, 20, *rng.choices([1, 2, 3, 4], k=150)]
    baskets = [tuple(sorted(rng.sample(range(45), size))) for size in sizes]
    baskets += [baskets[2], (100, 101), (100, 101), (100, 101), (200, 201)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    pairs_df = find_frequent_pairs(
        create_literal_df(
            spark, Counter(baskets).items(), "items array<int>, weight long"
        ),
        min_support,
    )
    assert_same_rows(
        pairs_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_support
        ],
    )


def test_ratios_round_half_away_from_zero(spark):
    cases = [
        (801, 200),
        (-801, 200),
        (1, 3),
        (2, 3),
        (0, 5),
        (4124999999999, 10**12),
        (10**15 + 5, 1000),
    ]
    ratios_df = create_literal_df(spark, [*cases, (1, 0)], "a long, b long").select(
        "a", "b", rounded_ratio("a", "b")
    )
    expected = [
        (a, b, (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in cases
    ]
    assert_same_rows(ratios_df, [*expected, (1, 0, None)])


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def hash_rows(*rows):
        return fingerprint(create_literal_df(spark, rows, "a string, b string"))

    assert (
        hash_rows(("x", None), ("y", "z"))
        == hash_rows(("y", "z"), ("x", None))
        != hash_rows((None, "x"), ("y", "z"))
    )
