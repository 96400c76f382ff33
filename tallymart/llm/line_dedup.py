"""Deleting later copies of repeated runs of lines, found in a suffix array over line ids. Built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallymart.llm.frames import let, row_key, store, join_lookup_value
from tallymart.llm.repeats import find_longest_previous_matches


def remove_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Delete every run of lines that also starts earlier in the corpus, down to a single line of one character.

    Earlier means a smaller ``doc_id``, or higher up in the same text, so the first copy of a line always stays.
    Lines compare without the blanks at their ends; blank lines don't interrupt a run, and go if they lie inside
    one. A caller who wants to keep short repeats, such as headings, can spare the runs under ``min_chars`` characters.

    Returns every row with its ``text`` shortened, ``removed_runs`` (``first`` and ``last`` line, from 1) and
    ``n_removed_lines``. Each run is, as a whole, a copy of an earlier one and reaches as far as any copy does; where
    two overlap, the first has the shared lines. Other columns pass through, unless they have one of these names.
    Null and empty texts stay as they are, and a text of any length is taken whole. Rows with equal id and text are
    one document and get the same result. Different texts under one id are ordered by their hash, and rows without
    an id come last.
    """
    key = row_key("doc_id", "text")
    copies = find_longest_previous_matches(
        store(_hash_lines(docs, key), "lines"), min_chars
    )
    noted, runs = join_lookup_value(
        docs, key, store(_find_maximal_runs(copies), "line-runs")
    )
    lines = split("text", "\n")
    is_cut = col(runs).isNotNull()
    removed = aggregate(
        runs, lit(0), lambda total, run: total + run["last"] - run["first"] + 1
    )
    results = {
        "text": when(
            is_cut, let(lines, lambda held: _remove_line_runs(held, col(runs)))
        ).otherwise(col("text")),
        "removed_runs": coalesce(runs, array()),
        "n_removed_lines": coalesce(removed, lit(0)).cast("long"),
    }
    return (
        noted.withColumn(runs, when(is_cut, _to_line_numbers(col(runs), lines)))
        .withColumns(results)
        .drop(runs)
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _hash_lines(docs: DataFrame, key: Column) -> DataFrame:
    """A line is known by its length and a digest wide enough for trillions of lines."""
    filled = array_remove(transform(split("text", "\n"), _trim_line), "")
    lines = docs.select(key.alias("owner"), filled.alias("lines"))
    return lines.selectExpr(
        "owner", "posexplode(lines) AS (position, line)"
    ).selectExpr(
        "owner", "position", "unhex(md5(line)) AS token", "length(line) AS weight"
    )


def _find_maximal_runs(copies: DataFrame) -> DataFrame:
    """Per document, the copies that lie inside no other, each from where the one before it ends."""
    before = (
        Window.partitionBy("owner")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        copies.selectExpr("owner", "position AS first", "position + length - 1 AS last")
        .withColumn("first", greatest("first", F.max("last").over(before) + 1))
        .filter("first <= last")
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("runs"))
    )


def _to_line_numbers(runs: Column, lines: Column) -> Column:
    """Positions count only the lines that aren't blank."""

    def renumbered(numbers: Column) -> Column:
        return transform(
            runs,
            lambda run: struct(
                *(numbers[run[end]].alias(end) for end in ("first", "last"))
            ),
        )

    return let(
        array_compact(
            transform(lines, lambda line, at: when(_trim_line(line) != "", at + 1))
        ),
        renumbered,
    )


def _remove_line_runs(lines: Column, runs: Column) -> Column:
    starts = array_prepend(transform(runs, lambda run: run["last"] + 1), 1)
    stops = array_append(runs["first"], size(lines) + 1)
    kept = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start, stop - start)
    )
    return array_join(flatten(kept), "\n")
