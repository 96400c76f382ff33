"""Convert raw documents to token IDs: quality filtering, deduplication, benchmark decontamination and encoding.

Each stage consumes the previous stage's output. All but the last preserve the input schema and pass extra
columns through unchanged. Every stage supports empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallymart.llm import bpe
from tallymart.llm.decontamination import flag_contamination
from tallymart.llm.frames import store
from tallymart.llm.jobs import (
    MIN_QUALITY_SCORE,
    WORD_TOKENIZER,
    read_table,
    train_quality_model,
)
from tallymart.llm.line_dedup import remove_repeated_lines
from tallymart.llm.near_dedup import remove_near_duplicates
from tallymart.llm.vocabulary import get_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``. Null text scores as empty."""
    scored = train_quality_model(spark, sf_dir).score(_pack_metadata(docs))
    return scored.filter(col("score") >= MIN_QUALITY_SCORE).transform(
        _unpack_metadata, docs
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line spans, keeping the first, and drop documents left blank. Null and empty input texts are kept."""
    deduped = remove_repeated_lines(_pack_metadata(docs)).filter(
        r"n_removed_lines = 0 OR text RLIKE '\\S'"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed_lines") > 0, length("text")).otherwise(
            col("others.n_chars")
        )
        deduped = deduped.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_metadata(deduped, docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact or near duplicates. Null and empty texts form a single cluster."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir``. Null and empty texts are kept."""
    flagged = flag_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").transform(_unpack_metadata, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, packed ``ids`` and ``decoded`` text. Null text has no tokens."""
    return bpe.encode(docs, get_tokenizer_path(WORD_TOKENIZER), with_decoded=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    metadata = struct(
        *(_quote_identifier(name) for name in docs.columns if name != "text")
    )
    return docs.select("doc_id", "text", metadata.alias("others"))


def _unpack_metadata(rows: DataFrame, like: DataFrame) -> DataFrame:
    return rows.select(
        *(
            "text" if name == "text" else f"others.{_quote_identifier(name)}"
            for name in like.columns
        )
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
