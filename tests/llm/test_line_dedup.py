"""Tests for suffix array construction and line deduplication against brute-force references."""

import random
from os.path import commonprefix

from tallymart.llm.line_dedup import remove_repeated_lines
from tallymart.llm.suffix_array import build_suffix_array
from tallymart.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents


def brute_force_dedup(texts, min_chars):
    """Yield each deduplicated text and its removed line count by checking every run of consecutive lines."""
    seen_runs = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen_runs and sum(map(len, run)) >= min_chars:
                    removed_indices.update(range(start, end))
                seen_runs.add(run)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def test_suffix_ranks_and_lcp_match_brute_force(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    sequences = [
        [7] * 6,
        [7] * 6,
        *(rng.choices([2, 7, 9], k=rng.randint(1, 7)) for _ in range(25)),
    ]
    rows = [
        (seq_id, offset, symbol)
        for seq_id, seq in enumerate(sequences)
        for offset, symbol in enumerate(seq)
    ]
    suffix_array = build_suffix_array(
        create_literal_df(spark, rows, "sequence int, offset int, symbol long")
    )

    sorted_suffixes = [
        (),
        *sorted({tuple(sequences[seq_id][offset:]) for seq_id, offset, _ in rows}),
    ]
    expected = [
        (seq_id, offset, sorted_suffixes.index(tuple(sequences[seq_id][offset:])))
        for seq_id, offset, _ in rows
    ]
    assert_same_rows(
        suffix_array.suffixes.select("sequence", "offset", "rank"), expected
    )
    assert_same_rows(
        suffix_array.lcp,
        [
            (rank, len(commonprefix(sorted_suffixes[rank - 1 : rank + 1])))
            for rank in range(1, len(sorted_suffixes))
        ],
    )


def test_removes_only_duplicate_runs_of_at_least_min_chars(spark, monkeypatch):
    monkeypatch.setattr("tallymart.llm.suffix_array.BLOCK_RANKS", 4)
    rng = random.Random(2)
    lines = ["a", "b", "cc", "ddd", "a long line"]
    texts = [
        "\n".join(rng.choices([*lines, f"only {n}"], k=rng.randint(1, 9)))
        for n in range(80)
    ]
    result_df = remove_repeated_lines(
        make_documents(spark, enumerate(texts)), min_chars=6
    )
    expected = [
        (doc_id, *result) for doc_id, result in enumerate(brute_force_dedup(texts, 6))
    ]
    assert_same_rows(result_df.select("doc_id", "text", "n_removed_lines"), expected)


def test_removes_duplicate_lines_regardless_of_length_or_frequency(spark):
    # The texts are synthetic.
    texts = [f"opening {n}\nShare this page.\nclosing {n}" for n in range(300)]
    texts += [
        "x\nfirst of two",
        "second of two\nx",
        "la\nverse\nla\nla",
        "x\nShare this page.",
    ]
    expected = [
        (0, texts[0], 0),
        *((n, f"opening {n}\nclosing {n}", 1) for n in range(1, 300)),
    ]
    expected += [
        (300, texts[300], 0),
        (301, "second of two", 1),
        (302, "la\nverse", 2),
        (303, "", 2),
    ]
    result_df = remove_repeated_lines(make_documents(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "text", "n_removed_lines"), expected)


def test_removed_runs_are_longest_previous_matches(spark):
    rng = random.Random(3)
    texts = ["x", "y", "xy", "xy", "a" * 14, "ab" * 7]
    texts += [
        "".join(rng.choices("abc", [4, 3, 1], k=rng.randint(1, 14))) for _ in range(60)
    ]
    seen_suffixes, expected = [], []
    for doc_id, text in enumerate(texts):
        runs, prev_end = [], 0
        for start in range(len(text)):
            end = start + max(
                (len(commonprefix([text[start:], suffix])) for suffix in seen_suffixes),
                default=0,
            )
            if end > max(start, prev_end):
                runs.append((max(start, prev_end) + 1, end))
                prev_end = end
            seen_suffixes.append(text[start:])
        expected.append((doc_id, runs))
    assert expected[2:4] == [(2, [(1, 1), (2, 2)]), (3, [(1, 2)])]
    result_df = remove_repeated_lines(
        make_documents(spark, enumerate(map("\n".join, texts)))
    )
    assert (
        sorted(
            (row.doc_id, list(map(tuple, row.removed_runs)))
            for row in result_df.collect()
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    passage = "one two three " * 5 + "end"
    other_passage = "four five six " * 5 + "end"
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        (1, f"{passage}\nshort", f"{passage}\nshort", []),
        (1, f"{passage}\nshort", f"{passage}\nshort", []),
        (2, f"\nown\n {passage}\r\n\nshort\n\nlast", "\nown\n\nlast", [(3, 5)]),
        (
            3,
            f"short\n{other_passage}\n{other_passage}",
            other_passage,
            [(1, 1), (3, 3)],
        ),
        (4, f"{long_text}\n{passage}", long_text, [(50_001, 50_001)]),
        (None, passage, "", [(1, 1)]),
        (5, None, None, []),
        (5, "", "", []),
    ]
    result_df = remove_repeated_lines(
        make_documents(spark, [case[:2] for case in cases])
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_runs",
        "n_removed_lines",
    ]
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed_runs)))
        for row in result_df.collect()
    ]
    assert_same_rows(actual, [(doc_id, text, runs) for doc_id, _, text, runs in cases])
