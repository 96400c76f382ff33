"""Pseudonymize PII with keyed surrogates of the same kind, using only built-in Spark functions."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymart.llm import person_names
from tallymart.llm.frames import let, row_key, store, join_lookup_value
from tallymart.llm.pii_formats import FORMATS
from tallymart.operators.summaries import union_all

# If collisions remain after this many attempts, each retry appends one more digit so every value gets a surrogate.
MAX_FORMAT_PRESERVING_ATTEMPTS = 24

_WORD_START = r"(?<![\p{L}\p{N}])"
_STRUCTURED_PII_PATTERN = (
    f"{_WORD_START}(?:{'|'.join(fmt.pattern for fmt in FORMATS.values())})"
)


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, account and social security numbers, and secrets.

    A value maps to the same surrogate across the corpus regardless of formatting. This also applies to later
    partial mentions of a name within a text. Distinct values get distinct surrogates, and no surrogate collides
    with a real value in the corpus. If ``key`` is omitted, it is derived from all detected values, so reproducing
    the mapping requires the full corpus. An explicit key appears in the query plan, and thus in Spark's event log.

    Returns every row with its ``text`` rewritten, plus ``replacements`` (``kind`` and ``surrogate``, in text order)
    and ``n_replacements``. Existing columns with these names are overwritten; others pass through. Null and empty
    texts are unchanged. Texts are never truncated, and each row is rewritten from its own text, even if its id is
    null or duplicated. The scratch directory retains the detected PII, so secure it like the corpus itself.
    """
    doc_key = row_key("doc_id", "text")
    mentions = store(
        find_mentions(docs.select(doc_key.alias("owner"), "text")), "mentions"
    )
    surrogates = assign_surrogates(mentions.select("kind", "value").distinct(), key)
    formatted = _dispatch_by_kind(
        {
            kind: fmt.spell(col("mention"), col("surrogate"))
            for kind, fmt in FORMATS.items()
        }
    )
    edit = struct("number", "kind", coalesce(formatted, "surrogate").alias("surrogate"))
    name_mention = when(col("kind").isin(*person_names.KINDS), col("mention"))
    edits = (
        mentions.join(surrogates, ["kind", "value"])
        .groupBy("owner")
        .agg(
            struct(
                sort_array(collect_set(edit)).alias("edits"),
                collect_set(name_mention).alias("names"),
            )
        )
        .toDF("owner", "plan")
    )
    docs_with_plan, plan_col = join_lookup_value(docs, doc_key, store(edits, "edits"))
    rewritten = when(
        col(plan_col).isNotNull(),
        _apply_replacements(col(f"{plan_col}.edits"), col(f"{plan_col}.names")),
    )
    output_columns = {
        "text": coalesce(f"{plan_col}.text", "text"),
        "replacements": coalesce(f"{plan_col}.replacements", array()),
        "n_replacements": coalesce(array_size(f"{plan_col}.replacements"), lit(0)).cast(
            "long"
        ),
    }
    return (
        docs_with_plan.withColumn(plan_col, rewritten)
        .withColumns(output_columns)
        .drop(plan_col)
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per PII ``mention`` in ``text``, with its ``owner``, ``number``, ``kind`` and canonical ``value``."""
    mention = col("mention")
    with_names = texts.withColumn("names", person_names.extract_name_parts(col("text")))
    matches = with_names.select(
        "owner",
        "names",
        posexplode(
            regexp_extract_all("text", _build_pii_pattern(col("names.word")), 0)
        ).alias("number", "mention"),
    )
    name_kind = get("names.kind", array_position("names.word", mention).cast("int") - 1)
    pattern_kinds = (
        when(mention.rlike(rf"\A(?:{fmt.pattern})\z"), kind)
        for kind, fmt in FORMATS.items()
    )
    # Credentials are detected by a preceding keyword, so they are the only mentions that match nothing in isolation.
    classified = matches.withColumn(
        "kind", coalesce(*pattern_kinds, name_kind, lit("secret"))
    )
    value = coalesce(
        _dispatch_by_kind(
            {kind: fmt.canonical(mention) for kind, fmt in FORMATS.items()}
        ),
        mention,
    )
    return classified.select("owner", "number", "mention", "kind", value.alias("value"))


def assign_surrogates(values: DataFrame, key: str | None = None) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that matches no real value.

    Candidates are generated from the key. When several values get the same candidate, the smallest keeps it. The
    rest retry, as do those that collide with a real value or an assigned surrogate. Each attempt is materialized.
    """
    values = pending = store(values, "values")
    secret = (
        sha2(lit(key), 256) if key is not None else lit(_fingerprint_values(values))
    )
    assigned = []
    for attempt in count():
        candidates = store(
            pending.withColumn("surrogate", _generate_candidate(secret, attempt)),
            "candidates",
        )
        reserved = union_all(
            [
                values.selectExpr("value AS surrogate"),
                *(df.select("surrogate") for df in assigned),
            ]
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(struct("kind", "value")).alias("winner")
        )
        accepted = deduplicated.join(reserved, "surrogate", "left_anti")
        assigned.append(store(accepted.select("winner.*", "surrogate"), "surrogates"))
        pending = candidates.select("kind", "value").join(
            assigned[-1], ["kind", "value"], "left_anti"
        )
        if candidates.count() == assigned[-1].count():
            return union_all(assigned)


def _fingerprint_values(values: DataFrame) -> str:
    """Compute an order-independent fingerprint of all values from four separately salted XOR hash aggregates."""
    return str(
        tuple(
            values.agg(
                *(bit_xor(xxhash64(lit(salt), "value")) for salt in range(4))
            ).first()
        )
    )


def _generate_candidate(secret: Column, attempt: int) -> Column:
    value = col("value")

    def generate_from_seed(seed: Column) -> Column:
        format_candidates = {
            kind: fmt.draw(value, seed) for kind, fmt in FORMATS.items()
        }
        name_candidates = {
            kind: person_names.generate_surrogate_name(kind, value, seed, attempt)
            for kind in person_names.KINDS
        }
        extra_digits = left(
            regexp_replace(seed, "[a-f]", ""),
            lit(max(0, attempt - MAX_FORMAT_PRESERVING_ATTEMPTS)),
        )
        return concat(
            _dispatch_by_kind(format_candidates | name_candidates), extra_digits
        )

    inner_hash = sha2(concat_ws("\n", secret, lit(str(attempt)), "kind", value), 256)
    return let(sha2(concat(secret, inner_hash), 256), generate_from_seed)


def _dispatch_by_kind(exprs_by_kind: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def _build_pii_pattern(names: Column) -> Column:
    """Build a regex for structured PII and the names found in a text, matching compound names before their parts."""
    name_pattern = array_join(sort_array(names, asc=False), "|")
    combined_pattern = concat(
        lit(f"{_STRUCTURED_PII_PATTERN}|{_WORD_START}(?:"),
        name_pattern,
        lit(r")(?!\p{L})"),
    )
    return when(size(names) > 0, combined_pattern).otherwise(
        lit(_STRUCTURED_PII_PATTERN)
    )


def _apply_replacements(edits: Column, names: Column) -> Column:
    segments = split(col("text"), _build_pii_pattern(names))
    parts = zip_with(
        segments,
        edits["surrogate"],
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    replacements = transform(edits, lambda edit: edit.dropFields("number"))
    return struct(
        array_join(parts, "").alias("text"), replacements.alias("replacements")
    )
