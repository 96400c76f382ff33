"""Finding benchmark passages in a corpus through a positional inverted index. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallymart.llm.frames import let, store, join_lookup_value
from tallymart.operators.joins import join_parent

WINDOW_WORDS = 13
SLOP_WORDS = 2

# A document is contaminated if at least one in so many of its words is hit.
CONTAMINATION_RATIO_DENOMINATOR = 20

# Terms are 32-bit numbers, so a set of up to this many makes a hash table of well under 100 MB.
MAX_BROADCAST_TERMS = 2_000_000

# Words consist of ASCII letters and digits, and of everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def build_index(docs: DataFrame) -> DataFrame:
    """The postings ``term``, ``document`` and ``position`` of every word, ready to be written.

    Each partition of the corpus gives one segment, sorted by term. Nothing is shuffled, and the list of a
    frequent word is spread over all segments. A term is a word's hash; a collision only adds a candidate.
    """
    words = docs.select(_document_key().alias("document"), "text").select(
        "document", posexplode(_extract_words()).alias("position", "word")
    )
    term = F.hash(_lowercase_ascii(col("word"))).alias("term")
    return words.select(term, "document", "position").sortWithinPartitions("term")


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``matches``: each place where a text holds ``window`` consecutive words of a benchmark item.

    An item of fewer words is one window, and A-Z compare as a-z. A match has its ``start`` word, from 0, its
    ``length``, the ``item_ids`` and its ``gap``: 0 for the exact phrase, or else how many other words, up to
    ``slop``, stand between the window's words. Pass a stored ``index`` to use it for several benchmarks.

    The postings of each window's two rarest terms are intersected, and only the places that remain are
    compared with the text. Every row is judged on its own whole text, even if its id is null or repeated.
    Null texts have no words. An item without an id matches, but is not named. Other columns pass through.
    """
    if window < 1 or slop < 0:
        raise ValueError("A window needs a word, and the slop cannot be negative")
    postings = store(build_index(docs), "postings") if index is None else index
    windows = store(
        _add_rarest_term_probes(
            store(_build_benchmark_ngrams(benchmark, window), "benchmark-windows"),
            postings,
        ),
        "anchored-windows",
    )
    starts = explode(expr(f"sequence(position - anchor - {slop}, position - anchor)"))
    candidates = (
        _intersect_postings(postings, windows.select("probe").distinct(), slop)
        .join(windows, "probe")
        .select("document", starts.alias("start"), "phrase", "item_ids")
        .filter("start >= 0")
        .groupBy("document")
        .agg(
            expr(
                "sort_array(collect_set(struct(start, phrase, item_ids))) AS candidates"
            )
        )
    )
    noted, found = join_lookup_value(
        docs, _document_key(), store(candidates, "candidates")
    )
    matches = let(
        _words(),
        lambda words: transform(
            found, lambda candidate: _find_shortest_match(words, candidate, slop)
        ),
    )
    confirmed = when(col(found).isNotNull(), array_compact(matches))
    return noted.withColumn("matches", coalesce(confirmed, array())).drop(found)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Add ``matches``, as ``find_matches`` does, and what follows from them; columns of these names are replaced.

    ``n_words`` counts a text's words and ``n_hit`` those inside an exact match. ``item_ids`` are the items with
    an exact match and ``near_item_ids`` those with only a proximity match, both as sorted strings. A text is
    ``contaminated`` if a twentieth of its words, and at least one, is hit.
    """

    def items(matches: Column) -> Column:
        return array_sort(array_distinct(flatten(matches["item_ids"])))

    exact = F.filter("matches", lambda match: match["gap"] == 0)
    hit = transform(
        exact,
        lambda match: sequence(match["start"], match["start"] + match["length"] - 1),
    )
    figures = {
        "n_words": coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
            "long"
        ),
        "n_hit": F.size(array_distinct(flatten(hit))).cast("long"),
        "item_ids": items(exact),
        "near_item_ids": array_except(items(col("matches")), items(exact)),
    }
    contaminated = expr(
        f"n_hit > 0 AND {CONTAMINATION_RATIO_DENOMINATOR} * n_hit >= n_words"
    )
    return (
        find_matches(docs, benchmark, window, slop)
        .withColumns(figures)
        .withColumn("contaminated", contaminated)
    )


def _document_key() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(_WORD_PATTERN), 0)


def _words() -> Column:
    return transform(_extract_words(), _lowercase_ascii)


def _lowercase_ascii(word: Column) -> Column:
    """Lower-case A-Z alone. ``lower`` is much faster than ``translate``, and does just that to an ASCII word."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, letters.upper(), letters)
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct ``phrase`` with the items that hold it."""

    def phrases(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - window + 1, lit(1)))
        return when(
            F.size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, window)),
        )

    return (
        benchmark.select(
            col("item_id").cast("string"),
            explode(let(_words(), phrases)).alias("phrase"),
        )
        .groupBy("phrase")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _add_rarest_term_probes(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Give each window that can occur the offset of its rarest term, and a ``probe`` of its two rarest terms.

    Overlapping windows mostly share their probe. A window of one word is probed with that word twice.
    """
    slots = windows.selectExpr(
        "*", "posexplode(transform(phrase, word -> hash(word))) AS (offset, term)"
    )
    frequencies = (
        _filter_postings(postings, slots.select("term")).groupBy("term").count()
    )
    return (
        join_parent(slots, frequencies, "term", "left")
        .groupBy("phrase", "item_ids")
        .agg(
            expr(
                "slice(sort_array(collect_list(struct(coalesce(count, 0) AS count, offset, term))), 1, 2) AS rare"
            )
        )
        .selectExpr("phrase", "item_ids", "rare[0] AS a", "element_at(rare, -1) AS b")
        .filter("a.count > 0")
        .selectExpr(
            "phrase",
            "item_ids",
            "a.offset AS anchor",
            "struct(a.term AS rarest, b.term AS other, b.offset - a.offset AS distance) AS probe",
        )
    )


def _intersect_postings(postings: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """The places of each probe's rarest term from which the other lies at its distance, or up to ``slop`` farther."""
    terms = probes.selectExpr("explode(array(probe.rarest, probe.other))")
    lists = store(_filter_postings(postings, terms), "rare-postings")
    rarest = lists.join(probes, expr("term = probe.rarest")).selectExpr(
        "probe",
        "document",
        "position",
        f"explode(sequence(0, {slop} * int(sign(probe.distance)))) AS shift",
    )
    other = lists.join(probes, expr("term = probe.other"))
    adjusted = other.selectExpr(
        "probe", "document", "position - probe.distance AS adjusted"
    )
    return rarest.withColumn("adjusted", expr("position + shift")).join(
        adjusted, adjusted.columns, "left_semi"
    )


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    terms = terms.toDF("term").distinct()
    return postings.join(
        broadcast(terms) if terms.count() <= MAX_BROADCAST_TERMS else terms,
        "term",
        "left_semi",
    )


def _find_shortest_match(words: Column, candidate: Column, slop: int) -> Column:
    """The shortest match of a candidate's phrase that begins at its start, or null."""
    phrase = candidate["phrase"]
    start = candidate["start"]
    size = F.size(phrase)

    def progress(matched: Column, read: Column) -> Column:
        return struct(matched.alias("matched"), read.alias("read"))

    def step(state: Column, word: Column) -> Column:
        is_next = (word == phrase[state["matched"]]).cast("int")
        return when(
            state["matched"] < size,
            progress(state["matched"] + is_next, state["read"] + 1),
        ).otherwise(state)

    def result(state: Column) -> Column:
        length = state["read"]
        found = {
            "start": start,
            "length": length,
            "gap": length - size,
            "item_ids": candidate["item_ids"],
        }
        return when(
            state["matched"] == size,
            struct(*(value.alias(name) for name, value in found.items())),
        )

    scanned = aggregate(
        F.slice(words, start + 1, size + slop), progress(lit(0), lit(0)), step, result
    )
    return when(get(words, start) == phrase[0], scanned)
