"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

import random

import pytest

import corpus_pipeline
from tallymart.llm.frames import store
from tallymart.sources.literals import create_literal_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_words,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def write_folder(spark, tmp_path):
    def write_tables(**tables):
        for name, schema in SCHEMAS.items():
            df = with_conflicting_columns(
                create_literal_df(spark, tables.get(name, []), schema)
            )
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, write_folder):
    rng = random.Random(14)
    clean_texts = [
        " ".join(generate_words(rng, rng.randint(60, 300))) for _ in range(32)
    ]
    texts = dict(enumerate(clean_texts[:30])) | {
        100 + n: clean_texts[n].upper().replace(" ", "!! ") for n in range(10)
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in texts]
    texts |= {
        200: clean_texts[0],
        201: f"{clean_texts[30]}\n{clean_texts[1]}",
        300: f"{clean_texts[2]} more",
        400: clean_texts[31],
    }
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()]
    input_dir = write_folder(
        documents=[*rows, rows[5]],
        labels=labels,
        benchmark=[(1, clean_texts[31][:300])],
    )

    docs_df = source_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_ids = sorted([*texts, 5])
    removed_ids_by_stage = (range(100, 110), [200], [300, 5], [400], [])
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        stage_input_df, docs_df = docs_df, store(stage(spark, docs_df, input_dir), name)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert (
            sorted(row.doc_id for row in docs_df.collect()) == expected_ids
            and stage_input_df.dtypes == source_df.dtypes
        )

    for row in stage_input_df.collect():
        text = clean_texts[30] if row.doc_id == 201 else texts[row.doc_id]
        assert row[1:] == (
            text,
            None,
            "web",
            len(text),
            *["extra"] * len(CONFLICTING_COLUMNS),
        )
    assert all(
        row.n_tokens == len(row.decoded.split()) > 0 for row in docs_df.collect()
    )


def test_dedup_lines_keeps_only_first_occurrence_of_frequent_short_line(
    spark, tmp_path
):
    texts = [*(f"own {n}\nRead more." for n in range(300)), "Read more."]
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    result_df = corpus_pipeline.dedup_lines(
        spark, create_literal_df(spark, rows, SCHEMAS["documents"]), str(tmp_path)
    )
    expected_texts = [texts[0], *(f"own {n}" for n in range(1, 300))]
    assert sorted(result_df.collect()) == [
        (doc_id, text, None, "web", len(text))
        for doc_id, text in enumerate(expected_texts)
    ]


def test_handles_empty_input(spark, write_folder):
    assert corpus_pipeline.run_pipeline(spark, write_folder()).isEmpty()


def test_all_stages_handle_nulls_and_long_text(spark, write_folder):
    rows = [(1, None), (2, ""), (None, "a"), (3, "a " * 100_000)]
    input_dir = write_folder(
        documents=[(*row, None, None, None) for row in rows], benchmark=[(None, None)]
    )
    assert dict(
        corpus_pipeline.run_pipeline(spark, input_dir)["doc_id", "n_tokens"].collect()
    ) == {1: 0, None: 1, 3: 100_000}
