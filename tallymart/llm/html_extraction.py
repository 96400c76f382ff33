"""Extract the main text of web pages by removing each host's repeated boilerplate.

Each page is a sequence of tokens, one per text block with its markup. Token hashes are seeded by host, so
the suffix array over all sequences splits into one range per host, even when a large host spans many tasks.
Its LCP intervals identify the long substrings shared by distinct pages of a host.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from tallymart.llm.batches import (
    Batches,
    map_batches,
    iter_column_slices,
    to_utf8_bytes,
)
from tallymart.llm.frames import store, join_lookup_value
from tallymart.llm.html_blocks import Block, parse_blocks
from tallymart.llm.repeats import find_repeated_windows
from tallymart.operators.joins import join_parent

MIN_REPEAT_CHARS = 30

# A repeat is site-wide if it appears on at least this fraction and this number of a host's distinct pages.
SITE_WIDE_MIN_SHARE = 0.8
SITE_WIDE_MIN_PAGES = 3

_UNIQUE, _REPEATED, _SITE_WIDE = range(3)

# Per-character weight for each repetition level, used to score candidates for the main container.
_REPETITION_WEIGHTS = {_UNIQUE: 1, _REPEATED: 0.1, _SITE_WIDE: 0}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(pages: DataFrame, min_chars: int = MIN_REPEAT_CHARS) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, and counts of kept and removed blocks.

    A block is covered if it is part of a substring of at least ``min_chars`` characters shared by two distinct pages
    of the host; pages with the same article count as one. Covered blocks are removed (``n_covered_blocks``), but
    inside the article only if they are site-wide, because articles quote each other. Repetition cannot detect
    comments, rotating ads or the menus of a single-page host, so unique blocks that the markup identifies as
    boilerplate are also removed (``n_marked_blocks``).

    Kept blocks are separated by a blank line. Null HTML is treated as empty and yields empty text; HTML is never
    truncated. Pages without a host are grouped under one host. Each input row produces one output row, even if its
    ID is null or duplicated. Other columns are ignored.
    """
    host = xxhash64(regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1))
    page_key = struct(
        col("page_id").cast("long").alias("id"), F.hash("url", "html").alias("variant")
    )
    keyed_pages = pages.select(
        page_key.alias("page"),
        host.alias("host"),
        col("url").cast("string"),
        to_utf8_bytes("html"),
    )
    tokenized_pages = store(
        _tokenize_pages(keyed_pages).withColumn("owner", monotonically_increasing_id()),
        "page-tokens",
    )
    coverage = store(_find_shared_windows(tokenized_pages, min_chars), "coverage")

    def extract_partition(batches: Batches) -> Iterator[list]:
        for page_ids, urls, covered, compressed_pages in iter_column_slices(batches):
            yield [
                page_ids,
                urls,
                *zip(
                    *map(
                        _extract_page_text,
                        map(ZstdDecompressor().decompress, compressed_pages),
                        covered,
                    )
                ),
            ]

    joined, windows_col = join_lookup_value(
        keyed_pages.withColumn("html", _compress_html(col("html"))),
        col("page"),
        coverage,
    )
    schema = "page_id long, url string, text string, n_kept_blocks int, n_covered_blocks int, n_marked_blocks int"
    return map_batches(
        joined.select("page.id", "url", windows_col, "html"), extract_partition, schema
    )


def _compress_html(html: Column) -> Column:
    """Compress HTML with Zstandard. It dominates the shuffle size, and Spark's default codec compresses it poorly."""

    @arrow_udf("binary")
    def compress(pages: pa.Array) -> pa.Array:
        compressor = ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(page.as_buffer()) for page in pages], pa.binary()
        )

    return compress(html)


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``article`` hash, host-seeded token hashes (``tokens``) and token lengths (``weights``)."""

    def tokenize_page(host: int, page: bytes) -> tuple[int, list[int], list[int]]:
        def hash_text(text: str) -> int:
            return xxh3_64_intdigest(text.encode(), host % 2**64) - 2**63

        blocks = parse_blocks(page.decode())
        content_blocks = [block for block in blocks if not block.is_marked_aside]
        article = "\n".join(
            block.text
            for block in [block for block in content_blocks if block.in_article]
            or content_blocks
        )
        return (
            hash_text(article),
            [hash_text(block.token) for block in blocks],
            [len(block.token) for block in blocks],
        )

    def tokenize_partition(batches: Batches) -> Iterator[list]:
        for page_keys, hosts, html_pages in iter_column_slices(batches):
            yield [page_keys, hosts, *zip(*map(tokenize_page, hosts, html_pages))]

    schema = "page struct<id: long, variant: int>, host long, article long, tokens array<long>, weights array<int>"
    return map_batches(pages.select("page", "host", "html"), tokenize_partition, schema)


def _find_shared_windows(tokenized_pages: DataFrame, min_chars: int) -> DataFrame:
    """Return each page's token windows that also occur on a page of the same host with a different article."""
    entries = tokenized_pages.selectExpr(
        "owner", "posexplode(arrays_zip(tokens, weights)) AS (position, entry)"
    )
    tokens = entries.selectExpr(
        "owner", "position", "entry.tokens AS token", "entry.weights AS weight"
    )
    windows = find_repeated_windows(tokens, min_chars)
    host_counts = tokenized_pages.groupBy("host").agg(
        count_distinct("article").alias("host_pages")
    )
    interval_counts = (
        windows.join(tokenized_pages, "owner")
        .groupBy("host", "interval")
        .agg(count_distinct("article").alias("pages"))
    )
    is_site_wide = (
        f"pages >= greatest({SITE_WIDE_MIN_PAGES}, {SITE_WIDE_MIN_SHARE} * host_pages)"
    )
    level_expr = f"IF({is_site_wide}, {_SITE_WIDE}, {_REPEATED}) AS level"
    levels = join_parent(
        interval_counts.filter("pages > 1"), host_counts, "host"
    ).selectExpr("interval", level_expr)
    covered = collect_set(array("position", "length", "level")).alias("covered")
    return (
        windows.join(levels, "interval")
        .groupBy("owner")
        .agg(covered)
        .join(tokenized_pages, "owner")["page", "covered"]
    )


def _extract_page_text(
    page: bytes, covered: Sequence[Sequence[int]] | None
) -> tuple[str, int, int, int]:
    blocks = parse_blocks(page.decode())
    windows = sorted(
        (level, start, start + length) for start, length, level in covered or []
    )
    levels = [_UNIQUE] * len(blocks)
    for level, start, end in windows:
        levels[start:end] = [level] * (end - start)

    has_article = any(
        block.in_article and not block.is_marked_aside for block in blocks
    )
    container = None if has_article else _find_main_container(blocks, levels)
    in_article = [
        block.in_article if has_article else block.container == container
        for block in blocks
    ]
    template_indices = {
        index
        for index, level in enumerate(levels)
        if level != _UNIQUE and not in_article[index]
    }
    for level, start, end in windows:
        if level == _SITE_WIDE and all(in_article[start:end]):
            template_indices.update(range(start, end))
    content_texts = [
        block.text
        for index, block in enumerate(blocks)
        if index not in template_indices and not block.is_marked_aside
        if in_article[index] or not (has_article or block.is_link)
    ]
    return (
        "\n\n".join(content_texts),
        len(content_texts),
        len(template_indices),
        len(blocks) - len(content_texts) - len(template_indices),
    )


def _find_main_container(blocks: Sequence[Block], levels: Sequence[int]) -> int | None:
    """Return the container that directly holds the most text, weighted by repetition, or None if that is the root.

    Used as a fallback for pages without an article element.
    """
    scores: Counter[int] = Counter()
    for block, level in zip(blocks, levels):
        if not (block.is_marked_aside or block.is_link):
            scores[block.container] += len(block.text) * _REPETITION_WEIGHTS[level]
    return max(scores, key=scores.get, default=0) or None
