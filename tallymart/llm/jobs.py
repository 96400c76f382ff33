"""Jobs that run the corpus operators on a directory of Parquet tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallymart.llm import bpe
from tallymart.llm.decontamination import flag_contamination
from tallymart.llm.embedding_dedup import cluster_embeddings
from tallymart.llm.html_extraction import extract_main_text
from tallymart.llm.line_dedup import remove_repeated_lines
from tallymart.llm.near_dedup import cluster_near_duplicates
from tallymart.llm.pii import replace_personal_data
from tallymart.llm.quality import QualityModel, fit_quality_model
from tallymart.llm.token_counts import count_tokens
from tallymart.llm.token_files import read_token_files, write_token_files
from tallymart.llm.vocabulary import get_tokenizer_path
from tallymart.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.3
SURROGATE_SECRET_CONF = "spark.tallymart.surrogate.secret"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the 20% holdout set."""
    train_labels = read_table(spark, source_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, source_dir, "documents"), train_labels)


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that already occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_table(spark, source_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    extracted = extract_main_text(read_table(spark, source_dir, "pages"))
    count_cols = ("n_kept_blocks", "n_covered_blocks", "n_marked_blocks")
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", *count_cols
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    flagged = flag_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return flagged.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links within its label, its connected component and its keep flag."""
    return cluster_embeddings(read_table(spark, source_dir, "embeddings"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout labels."""
    scored = train_quality_model(spark, source_dir).score(
        read_table(spark, source_dir, "documents")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def surrogate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the session's secret key if one is configured."""
    pseudonymized = replace_personal_data(
        read_table(spark, source_dir, "documents"),
        spark.conf.get(SURROGATE_SECRET_CONF, None),
    )
    return pseudonymized.select("doc_id", "text", "n_replacements", "replacements")


def token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as binary token shards, then read back each document's offset, token count and checksum."""
    shard_dir = new_scratch_path(spark, "token-shards")
    write_token_files(
        read_table(spark, source_dir, "documents"),
        shard_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, shard_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context limit."""
    counts = count_tokens(
        read_table(spark, source_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token IDs and decoded text."""
    encoded = bpe.encode(
        read_table(spark, source_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        with_decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _is_held_out() -> Column:
    """Return the holdout predicate: 20% of IDs by hash, plus null IDs, which cannot be joined to a label."""
    return expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
