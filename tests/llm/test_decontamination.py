"""Tests for benchmark decontamination, with matches checked against a brute-force reference."""

import random
import re

from tallymart.llm.decontamination import find_matches, flag_contamination
from tallymart.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, generate_words, with_conflicting_columns


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def test_finds_all_exact_and_proximity_matches(spark):
    rng, ngram_size, slop = random.Random(9), 4, 2
    texts = ["".join(rng.choices("aaaabbcde", k=rng.randint(0, 30))) for _ in range(60)]
    items = [
        "e",
        "aa",
        "aaaaa",
        "abz",
        *("".join(rng.choices("abcde", k=rng.randint(2, 7))) for _ in range(12)),
    ]
    expected = []
    for item_id, item in enumerate(items):
        for ngram in {
            item[start : start + ngram_size]
            for start in range(max(1, len(item) - ngram_size + 1))
        }:
            for doc_id, text in enumerate(texts):
                spans = re.finditer(f"(?=({'.*?'.join(ngram)}))", text)
                gaps = ((span.start(), len(span[1]) - len(ngram)) for span in spans)
                expected += [
                    (doc_id, str(item_id), start, gap)
                    for start, gap in gaps
                    if gap <= slop
                ]

    docs_df = make_documents(spark, enumerate(map(" ".join, texts)))
    matches_df = find_matches(
        docs_df,
        make_benchmark(spark, enumerate(map(", ".join, items))),
        ngram_size,
        slop,
    )
    actual_df = matches_df.selectExpr("doc_id", "inline(matches)").selectExpr(
        "doc_id", "explode(item_ids)", "start", "gap"
    )
    assert_same_rows(actual_df, expected)


def test_flag_contamination_handles_edge_cases(spark):
    rng = random.Random(10)
    words = [f"é{number}x" for number in range(15)]
    passage = " ".join(words[:13])

    def pad_passage(word_count):
        return f"{' '.join(generate_words(rng, word_count))} {passage}"

    items = [
        (10, " ".join(words)),
        (9, passage),
        (9, passage),
        (None, "no name"),
        (3, None),
        (4, "..."),
    ]
    cases = [
        (1, pad_passage(247), 260, 13, ["10", "9"], [], True),
        (2, pad_passage(248), 261, 13, ["10", "9"], [], False),
        (3, pad_passage(100_000), 100_013, 13, ["10", "9"], [], False),
        *[(4, "_\n".join(words).replace("x", "X"), 15, 15, ["10", "9"], [], True)] * 2,
        (4, passage.upper(), 13, 0, [], [], False),
        (5, passage.replace(" ", " so ", 1), 14, 0, [], ["10", "9"], False),
        (None, "No name", 2, 2, [], [], True),
        (None, None, 0, 0, [], [], False),
        (6, "", 0, 0, [], [], False),
    ]
    flagged_df = flag_contamination(
        make_documents(spark, [case[:2] for case in cases]),
        make_benchmark(spark, items),
    )
    actual_df = flagged_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "near_item_ids", "contaminated"
    )
    assert_same_rows(actual_df, [(doc_id, *expected) for doc_id, _, *expected in cases])
