"""Find long repeated runs across token sequences using the LCP intervals of their suffix array."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    greatest,
    lead,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
)

from tallymart.llm.frames import add_global_rank, store
from tallymart.llm.suffix_array import build_suffix_array, add_lcp_intervals
from tallymart.operators.joins import join_parent


def find_repeated_windows(tokens: DataFrame, min_weight: int) -> DataFrame:
    """Return the windows covering all repeated runs with a total weight of at least ``min_weight``.

    ``tokens`` is scanned twice and must have ``owner``, consecutive ``position``, ``token`` and a positive ``weight``.
    The result has ``owner``, ``position``, ``length`` and ``interval``; two windows contain the same tokens if and
    only if their intervals are equal. A maximal repeated run is the union of the overlapping windows inside it.
    There are at most two windows per token, whereas periodic text has a quadratic number of maximal runs.
    """
    spans, sequence_ids, symbols = _build_repeat_candidates(tokens, min_weight)
    (depth,) = symbols.agg(F.max("longest")).first()
    suffix_array = build_suffix_array(symbols, depth or 0)

    prefixes = suffix_array.suffixes.selectExpr(
        "sequence", "offset", "rank", "explode(sequence(shortest, longest)) AS length"
    )
    windows = add_lcp_intervals(prefixes, suffix_array.lcp).join(
        sequence_ids, "sequence"
    )
    occurrences = spans.join(windows, "digest")
    return store(
        occurrences.selectExpr(
            "owner", "first + offset AS position", "length", "interval"
        ),
        "windows",
    )


def find_longest_previous_matches(tokens: DataFrame, min_weight: int) -> DataFrame:
    """Return the ``length`` of the longest run starting at each ``owner`` and ``position`` that also occurs earlier.

    Takes the same ``tokens`` as ``find_repeated_windows``, but fully sorts the suffixes regardless of ``min_weight``.
    Positions whose match has a total weight below ``min_weight`` are omitted.
    """
    spans, sequence_ids, symbols = _build_repeat_candidates(tokens, min_weight)
    suffix_array = build_suffix_array(
        symbols.selectExpr(
            "sequence", "offset", "symbol", "symbol AS opening", "shortest"
        )
    )
    span_sizes = spans.selectExpr("digest", "owner", "first", "size(symbols) AS size")
    occurrences = (
        join_parent(span_sizes, sequence_ids, "digest")
        .join(suffix_array.suffixes, "sequence")
        .selectExpr(
            "rank",
            "opening",
            "shortest",
            "size - offset AS remaining",
            "owner",
            "first + offset AS position",
        )
    )
    occurrences = store(occurrences, "places")
    location = struct("owner", "position")
    entries = (
        occurrences.groupBy("rank", "opening")
        .agg(F.min(location).alias("earliest"))
        .join(suffix_array.lcp, "rank")
    )
    entries = store(entries, "entries")
    max_lcp = entries.select("rank", "earliest").join(
        _compute_max_lcp_with_earlier(entries), "rank", "left"
    )
    length = when(location > col("earliest"), col("remaining")).otherwise(col("shared"))
    matches = (
        join_parent(occurrences, max_lcp, "rank")
        .withColumn("length", length)
        .filter("length >= shortest")
    )
    return matches.select("owner", "position", "length")


def _compute_max_lcp_with_earlier(entries: DataFrame) -> DataFrame:
    """For each ``rank``, compute ``shared``, its maximum LCP with any suffix that occurs earlier in the corpus.

    The LCP of two ranks is the minimum LCP in the range between them. Ranks with the same ``opening`` symbol are
    recursively bisected, so each pair is separated by exactly one split, and its LCP is the smaller of the range
    minima on either side. Each rank therefore produces O(log n) rows, however deeply the intervals are nested.
    """
    rank_bounds = entries.groupBy("opening").agg(
        F.min("rank").alias("begin"), F.max("rank").alias("final")
    )
    bisected = (
        join_parent(entries, rank_bounds.filter("final > begin"), "opening")
        .withColumn(
            "level", expr("explode(sequence(0, length(bin(final - begin)) - 1))")
        )
        .selectExpr(
            "opening",
            "level",
            "rank",
            "lcp",
            "earliest",
            "shiftright(rank - begin, level) AS half",
        )
        .selectExpr("*", "half div 2 AS parting", "half % 2 = 1 AS is_upper")
    )
    split_window = "PARTITION BY opening, level, parting ORDER BY"
    upper_min_lcp = f"min(IF(is_upper, lcp, NULL)) OVER ({split_window} rank)"
    preceding = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    lower_min_lcp = f"coalesce(min(IF(is_upper, NULL, lcp)) OVER ({split_window} rank DESC {preceding}), {2**31 - 1})"
    return (
        bisected.selectExpr(
            "*", f"IF(is_upper, {upper_min_lcp}, {lower_min_lcp}) AS reach"
        )
        .selectExpr(
            "*",
            f"max(IF(is_upper, reach, 0)) OVER ({split_window} earliest) AS earlier_upper",
            f"max(IF(is_upper, 0, reach)) OVER ({split_window} earliest) AS earlier_lower",
        )
        .groupBy("rank")
        .agg(
            expr(
                "max(least(reach, IF(is_upper, earlier_lower, earlier_upper))) AS shared"
            )
        )
    )


def _build_repeat_candidates(
    tokens: DataFrame, min_weight: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the spans of repeated tokens, a ``sequence`` id per distinct ``digest``, and each sequence's symbols."""
    if min_weight < 1:
        raise ValueError("The least size of a repeat must be positive")
    repeated_tokens = (
        tokens.groupBy("token", "weight").count().filter("count > 1").drop("count")
    )
    alphabet, _ = add_global_rank(repeated_tokens, "token", "weight")
    spans = store(
        _find_repeated_token_spans(
            tokens.join(alphabet, ["token", "weight"]), min_weight
        ),
        "stretches",
    )

    unique_spans = spans.select("digest", "symbols", "weights").dropDuplicates(
        ["digest"]
    )
    unique_spans = store(
        unique_spans.withColumn("sequence", monotonically_increasing_id()), "sequences"
    )
    symbols = unique_spans.selectExpr(
        "sequence", "posexplode(arrays_zip(symbols, weights)) AS (offset, entry)"
    )
    symbols = symbols.selectExpr(
        "sequence", "offset", "entry.symbols AS symbol", "entry.weights AS weight"
    )
    symbols = store(_add_window_length_bounds(symbols, min_weight), "symbols")
    return spans, unique_spans.select("sequence", "digest"), symbols


def _find_repeated_token_spans(
    repeated_tokens: DataFrame, min_weight: int
) -> DataFrame:
    """Group consecutive repeated tokens into spans. No repeat contains a unique token, so only these need sorting."""
    island_id = col("position") - dense_rank().over(
        Window.partitionBy("owner").orderBy("position")
    )
    return (
        repeated_tokens.withColumn("skipped", island_id)
        .groupBy("owner", "skipped")
        .agg(expr("sort_array(collect_set(struct(position, rank, weight))) AS entries"))
        .selectExpr(
            "owner",
            "entries[0].position AS first",
            "entries.rank AS symbols",
            "entries.weight AS weights",
        )
        .filter(
            f"aggregate(weights, 0L, (total, weight) -> total + weight) >= {min_weight}"
        )
        .withColumn("digest", unhex(md5(col("symbols").cast("string"))))
    )


def _add_window_length_bounds(suffixes: DataFrame, min_weight: int) -> DataFrame:
    """Add the minimum and maximum window length for each suffix.

    Windows range from the ``shortest`` prefix that reaches ``min_weight`` to the ``longest`` containing no later window.
    """
    sequence_window = Window.partitionBy("sequence")
    offset_window = sequence_window.orderBy("offset")
    weight_window = sequence_window.orderBy("before").rangeBetween(0, min_weight - 1)
    meets_min_weight = (
        F.sum("weight").over(sequence_window) - col("before") >= min_weight
    )
    suffix_length = count("*").over(sequence_window) - col("offset")
    return (
        suffixes.withColumn(
            "before", F.sum("weight").over(offset_window) - col("weight")
        )
        .withColumn("shortest", when(meets_min_weight, count("*").over(weight_window)))
        .withColumn(
            "longest",
            greatest(
                "shortest",
                coalesce(lead("shortest").over(offset_window), suffix_length),
            ),
        )
        .selectExpr(
            "sequence",
            "offset",
            "symbol",
            "int(shortest)",
            "IF(shortest > 0, int(longest), NULL) AS longest",
        )
    )
