"""Read and write CSV files with headers. Reads are parallel even when quoted fields contain line breaks."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    last,
    lit,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    unix_millis,
    url_decode,
    when,
)

from tallymart.schema.extracts import EXTRACTS
from tallymart.session import materialize, while_set
from tallymart.sources.files import Folder

# Maximum lines per block within an input split. Blocks distribute the work even for an unsplittable compressed file.
BLOCK_LINES = 2**18
_BLOCK_KEY = ["path", "split", "block"]

# A quote opens a field only at the field's start, and closes it only before a comma or the end of the line.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
LEAVES_FIELD_OPEN = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_CONTINUES_FIELD = rf'\A{_QUOTED_TEXT}(?:\z|",|"\r?\z)'


def find_extracts(spark: SparkSession, delivery_dir: str) -> dict[str, str]:
    """Return the path of each extract in a delivery directory: a ``<name>.csv`` file or a ``<name>`` directory."""
    folder = Folder(spark, delivery_dir)
    candidates = ((name, entry) for name in EXTRACTS for entry in (f"{name}.csv", name))
    return {
        name: f"{folder.location}/{entry}"
        for name, entry in candidates
        if folder.has(entry)
    }


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the path, size and modification time of every file under a directory, without opening any."""
    files = spark.read.format("binaryFile").load(directory, recursiveFileLookup=True)
    return files.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame to a new directory in the warehouse's CSV dialect, without trimming or truncating values."""
    df.write.options(
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(output_dir)


def fixed_split_size(spark: SparkSession) -> AbstractContextManager:
    """Pin the input split size, which otherwise varies with executor count. Read and store records in this context."""
    return while_set(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )


def read_records(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Return the files at a location (``file_name``) and their records (``file_name``, ``record_text``).

    Headers are skipped. A subdirectory of part files, as written by Spark, is treated as one file. Lines are merged
    only between a field's opening quote and a valid closing quote, so an unmatched quote corrupts only one record.

    Spark's ``multiLine`` mode reads each file in a single task regardless of size, so files are split as plain text
    instead. A line starts either inside or outside a quoted field, and a first pass computes each block's final
    quote state for both cases. Propagating the state across blocks resolves each block's actual starting state.
    Only blocks with an open quoted field are shuffled.
    """
    lines = _read_numbered_lines(spark, location)
    blocks = _describe_blocks(lines).withColumn(
        "file_name", _file_name(Folder(spark, location).depth)
    )
    blocks = materialize(blocks, "csv-blocks")
    is_header = when(
        expr("line BETWEEN first_line AND last_line"),
        expr("starts_file AND line = first_line"),
    )
    enriched_lines = lines.join(blocks, _BLOCK_KEY, "left").withColumn(
        "is_header",
        is_header.otherwise(
            raise_error(f"{location} was split differently in two passes")
        ),
    )
    has_open_field = expr("(starts_open OR has_opener) IS TRUE")

    records = enriched_lines.filter(~has_open_field).select(
        "file_name", "is_header", "value"
    )
    if not blocks.filter(has_open_field).isEmpty():
        records = records.union(
            _merge_multiline_records(enriched_lines.filter(has_open_field))
        )
    record_text = expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return (
        blocks.select("file_name").distinct(),
        records.filter(~col("is_header")).select(
            "file_name", record_text.alias("record_text")
        ),
    )


def _read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with IDs and quote state transitions: a line ``sets`` the state, ``flips`` it or leaves it unchanged.

    If a line cannot continue an open field, the opening quote is treated as unmatched and the line starts a new record.
    """
    lines = spark.read.text(
        location, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    line_text = col("value")
    has_quote = line_text.contains('"')
    stays_open = ~has_quote | concat(lit('"'), line_text).rlike(LEAVES_FIELD_OPEN)
    return (
        lines.withColumn("block", expr(f"line div {BLOCK_LINES}"))
        .withColumn("opens", has_quote & line_text.rlike(LEAVES_FIELD_OPEN))
        .withColumn("continues", ~has_quote | line_text.rlike(_CONTINUES_FIELD))
        .withColumn(
            "stays_open", when(col("continues"), stays_open).otherwise(col("opens"))
        )
        .selectExpr(
            "*",
            "IF(opens = stays_open, int(opens), NULL) AS sets",
            "int(opens AND NOT stays_open) AS flips",
        )
    )


def _describe_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block with its line range and whether it starts inside a quoted field (``starts_open``)."""
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        F.max("opens").alias("has_opener"),
        expr("max(2 * line + sets) AS last_set"),
        expr("collect_list(IF(flips = 1, 2 * line, NULL)) AS flipping"),
    )
    transitions = blocks.selectExpr(
        "*",
        "last_set % 2 AS sets",
        "size(filter(flipping, at -> at > coalesce(last_set, -1))) AS flips",
    )
    file_window = Window.partitionBy("path").orderBy("split", "block")
    is_first_block = row_number().over(file_window) == 1
    return _with_quote_state(transitions, file_window, lit(False)).select(
        *_BLOCK_KEY,
        "first_line",
        "last_line",
        "has_opener",
        "starts_open",
        is_first_block.alias("starts_file"),
    )


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``starts_open`` to each line or block: the most recently set quote state, toggled by each subsequent flip."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flip_counts = transitions.withColumn(
        "flips_before", coalesce(F.sum("flips").over(preceding_window), lit(0))
    )
    base_state = last(expr("sets + flips_before"), ignorenulls=True).over(
        preceding_window
    )
    state = coalesce(base_state, initial_state.cast("int")) + col("flips_before")
    return flip_counts.withColumn("starts_open", state % 2 == 1)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. If it has an unclosed quote, its lines stay separate records."""
    window = Window.partitionBy(_BLOCK_KEY).orderBy("line")
    start = last(
        expr("IF(starts_open AND continues, NULL, struct(split, line))"),
        ignorenulls=True,
    ).over(window)
    lines = _with_quote_state(lines, window, col("starts_open")).withColumn(
        "start", start
    )
    flags = (
        "opens OR starts_open AND continues AS is_piece",
        "starts_open AND continues AND NOT stays_open AS closes",
    )
    columns = ["file_name", "is_header", "value"]
    lines = materialize(
        lines.selectExpr(*_BLOCK_KEY, "line", "start", *flags, *columns), "csv-lines"
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("split", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = lines.groupBy(_BLOCK_KEY).agg(F.max("start").alias("carried"))
    carryover = carryover.withColumn("carried", F.max("carried").over(preceding_window))
    fragments = (
        lines.filter("is_piece")
        .join(carryover, _BLOCK_KEY)
        .withColumn("start", coalesce("start", "carried"))
    )
    closed_records = fragments.filter("closes").selectExpr(
        "path", "start", "true AS is_closed"
    )
    sorted_fragments = sort_array(collect_list(struct("split", "line", "value")))
    merged_records = (
        fragments.join(closed_records, ["path", "start"], "left")
        .groupBy("file_name", "path", expr("IF(is_closed, start, struct(split, line))"))
        .agg(
            F.max("is_header").alias("is_header"),
            array_join(sorted_fragments["value"], "\n").alias("value"),
        )
    )
    return (
        lines.filter("NOT is_piece")
        .select(columns)
        .union(merged_records.select(columns))
    )


def _file_name(location_depth: int) -> Column:
    """Return the first ``path`` segment below the location, or the last segment if the location is the file itself."""
    segments = split(regexp_replace("path", r"^[^/]*(//[^/]*)?/", ""), "/")
    encoded_name = coalesce(get(segments, location_depth), element_at(segments, -1))
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))
