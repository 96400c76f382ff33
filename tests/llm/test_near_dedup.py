"""Tests for banded alignment, Order MinHash and near-duplicate clustering against brute-force references."""

import random
from itertools import combinations

import pytest

from tallymart.llm.alignment import are_similar, banded_distance
from tallymart.llm.near_dedup import cluster_near_duplicates
from tallymart.llm.order_minhash import OrderMinHash, TwoScaleMinHash, hash_words
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    generate_words,
    reference_connected_components,
)


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, a_item in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, b_item in enumerate(b):
            row.append(
                min(prev_row[j] + (a_item != b_item), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def replace_random_words(rng, words, edits):
    edit_indices = set(rng.sample(range(len(words)), edits))
    return [
        f"new{rng.getrandbits(40)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def replace_every_nth_word(words, step):
    return [
        f"new{i}" if i % step == step // 2 else word for i, word in enumerate(words)
    ]


def sketch(words, minhash=OrderMinHash()):
    return minhash.sketch(hash_words(" ".join(words).encode()))


def test_banded_distance_is_exact_up_to_limit():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = (rng.choices("abc", k=rng.randint(0, 14)) for _ in range(2))
        limit = rng.randint(0, 12)
        distance = edit_distance(a, b)
        assert banded_distance(a, b, limit) == (distance if distance <= limit else None)


def test_similarity_is_threshold_inclusive_and_order_sensitive():
    rng = random.Random(4)
    words = generate_words(rng, 5000)
    assert are_similar(words, replace_random_words(rng, words, 1000), 0.8)
    assert not are_similar(words, replace_random_words(rng, words, 1001), 0.8)
    assert are_similar(words, words[400:] + words[:400], 0.8)
    assert not are_similar(words, words[2500:] + words[:2500], 0.8)


@pytest.mark.parametrize(("edits", "recall"), [(60, 0.87), (45, 0.98), (30, 1.0)])
def test_sketch_recall_for_randomly_edited_texts(edits, recall):
    rng = random.Random(edits)
    texts = [generate_words(rng, 300) for _ in range(400)]
    assert sum(
        (sketch(words) == sketch(replace_random_words(rng, words, edits))).any()
        for words in texts
    ) >= recall * len(texts)


@pytest.mark.parametrize(
    ("length", "step", "recall"),
    [
        (5, 5, 0.97),
        (7, 7, 1.0),
        (10, 10, 1.0),
        (10, 5, 0.99),
        (30, 5, 0.95),
        (300, 6, 0.97),
        (300, 5, 0.85),
    ],
)
def test_sketch_recall_for_short_texts_and_evenly_spaced_edits(length, step, recall):
    rng = random.Random(length)
    minhash = TwoScaleMinHash()
    texts = [generate_words(rng, length) for _ in range(400)]
    n_matches = sum(
        (
            sketch(words, minhash)
            == sketch(replace_every_nth_word(words, step), minhash)
        ).any()
        for words in texts
    )
    assert n_matches >= recall * len(texts)


def test_clusters_short_and_evenly_edited_copies_with_originals(spark):
    # The texts and their edited copies are synthetic.
    rng, pairs = random.Random(8), []
    for length, step in [(7, 7), (8, 8), (9, 9), (10, 10), (18, 6), *[(300, 6)] * 5]:
        words = generate_words(rng, length)
        pairs.append((words, replace_every_nth_word(words, step)))
    words = generate_words(rng, 7)
    pairs.append((words, words[:3] + words[4:]))
    texts = [" ".join(words) for pair in pairs for words in pair]
    result_df = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
    assert_same_rows(
        result_df,
        [
            (doc_id, doc_id - doc_id % 2, doc_id % 2 == 0)
            for doc_id in range(len(texts))
        ],
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = generate_words(random.Random(5), 2000)
    minhash = OrderMinHash(sketches=400)
    assert (
        0.4
        < (
            sketch(words, minhash) == sketch(words[1000:] + words[:1000], minhash)
        ).mean()
        < 0.6
    )
    assert (sketch(words, minhash) == sketch(words * 10, minhash)).mean() < 0.05


def test_splitting_buckets_into_blocks_preserves_clusters(spark):
    rng = random.Random(6)
    minhash = OrderMinHash(k=1, samples=1, sketches=3)
    texts = [generate_words(rng, 30)]
    for _ in range(70):
        texts.append(
            replace_random_words(rng, rng.choice(texts), rng.choice([0, 2, 5, 6, 7]))[
                rng.randint(0, 1) :
            ]
        )
    rng.shuffle(texts)
    edges = [
        (a, b)
        for (a, words_a), (b, words_b) in combinations(enumerate(texts), 2)
        if (sketch(words_a, minhash) == sketch(words_b, minhash)).any()
        and 5 * edit_distance(words_a, words_b) <= max(len(words_a), len(words_b))
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    result_df = cluster_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, texts))),
        0.8,
        minhash,
        block_words=2000,
    )
    assert 5 < len(set(expected.values())) < 50
    assert_same_rows(
        result_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in expected.items()
        ],
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(7)
    long_words = generate_words(rng, 60_000)
    other_words = generate_words(rng, 60_000)
    cases = [
        (1, " ".join(long_words), 1),
        (2, " ".join(replace_random_words(rng, long_words, 100)).upper(), 1),
        (3, " ".join(long_words[:30_000] + other_words[30_000:]), 3),
        *[(4, "Two words", 4)] * 2,
        (5, "two, words!", 4),
        (5, "another text under the same id", 4),
        (6, "another text under the same id", 4),
        (7, None, 7),
        (8, "", 7),
        (9, "?!", 9),
        (None, "Two words", None),
    ]
    result_df = cluster_near_duplicates(
        make_documents(spark, [case[:2] for case in cases])
    )
    assert_same_rows(
        result_df,
        [(doc_id, cluster_id, doc_id == cluster_id) for doc_id, _, cluster_id in cases],
    )
