"""Tests for the columns that jobs derive from operator output, using the smallest sample dataset."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tallymart.crosscheck import load_job_sql
from tallymart.llm import jobs
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.test_tokens import ids_of, library, pack_token_ids


@pytest.fixture(scope="module")
def texts(smallest_dir):
    rows = (
        pq.read_table(f"{smallest_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}


def test_contamination_matches_reference_sql(spark, smallest_dir):
    result_df = jobs.benchmark_contamination(spark, smallest_dir).drop("n_near_items")
    assert_matches_sql(
        result_df, load_job_sql(jobs.benchmark_contamination), smallest_dir
    )


def test_embedding_duplicates_match_reference_sql(spark, smallest_dir, tmp_path):
    # Replace each vector with four synthetic variants whose cosine similarities fall on both sides of the threshold.
    noise_expr = "(pmod(hash(vec_id, variant, place), 1000) / 1000 - 0.5)"
    variants_df = jobs.read_table(spark, smallest_dir, "embeddings").selectExpr(
        "*", "explode(sequence(0, 3)) AS variant"
    )
    variants_df.selectExpr(
        f"transform(embedding, (x, place) -> x * (1 + {noise_expr})) AS embedding",
        "label",
        "4 * vec_id + variant AS vec_id",
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = jobs.embedding_duplicates(spark, str(tmp_path))
    assert {row.n_links for row in result_df.collect()} >= {0, 1, 2, 3}
    assert_matches_sql(
        result_df, load_job_sql(jobs.embedding_duplicates), str(tmp_path)
    )


def test_token_shards_report_offsets_and_checksums(spark, smallest_dir, texts):
    sequences = [[*ids_of(jobs.WORD_TOKENIZER, text), 1] for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        (crc32(pack_token_ids(ids)) for ids in sequences),
    )
    assert_same_rows(jobs.token_shards(spark, smallest_dir), expected)


def test_token_counts_flag_documents_over_limit(spark, smallest_dir, texts):
    expected = [
        (doc_id, len(ids_of(jobs.BYTE_TOKENIZER, text)) > 512)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        jobs.token_counts(spark, smallest_dir).select("doc_id", "over_limit"), expected
    )


def test_bpe_round_trip_reports_token_and_text_digests(spark, smallest_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = ids_of(jobs.WORD_TOKENIZER, text)
        decoded = library(jobs.WORD_TOKENIZER).decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert_same_rows(jobs.bpe_round_trip(spark, smallest_dir), expected)
