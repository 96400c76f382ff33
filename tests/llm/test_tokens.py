"""Tests for BPE encoding, token counts and token files against the tokenizers library, using synthetic fuzz inputs."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from tallymart.llm import bpe, stream_vbyte
from tallymart.llm.bpe_trie import MergeTable, build_trie
from tallymart.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tallymart.llm.token_counts import TokenCountTable, TokenCounter, count_tokens
from tallymart.llm.token_files import read_token_files, write_token_files
from tallymart.llm.vocabulary import get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents

TEXT_FRAGMENTS = [
    *"aabest    ''.,!-19<|>=\n\r\t\0\x0b\x1c\x85\xa0\u2003\u3000\u0301\u030c\u0338\ufeff\U00011f04ÉßİΣJ½٣中😀",
    *("the", "ing", "uncharacteristic", "'ll", "'S", "'re", "</w>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def generate_fuzz_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)
    ]


EDGE_CASE_ROWS = [
    *enumerate(generate_fuzz_texts(300)),
    (300, None),
    (301, "ab" * 5000 + " long, text" * 120_000),
    *[(302, "twice")] * 2,
]
EDGE_CASE_ROWS += [(None, "no id")]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def ids_of(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        if "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    reference_model = models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    words = [
        "".join(letters)
        for length in (9, 1, 2, 5, 6)
        for letters in product("ab", repeat=length)
    ]
    actual = dict(MergeTable("ab", merges).encode(build_trie(words)))
    assert actual == {
        word: [token.value for token in reference_model.tokenize(word)]
        for word in words
    }


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encoder_matches_reference_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr("tallymart.llm.vocabulary.CACHE_BYTES", 500_000)
    monkeypatch.setattr("tallymart.llm.bpe_trie.KNOWN_PAIRS", 500)
    encoder = bpe.BpeEncoder(Path(get_tokenizer_path(name)).read_text())
    texts = generate_fuzz_texts(6000)
    for batch in (texts[start::10] for start in range(10)):
        encoded = encoder.encode([text.encode() for text in batch])
        assert encoded == [pack_token_ids(ids_of(name, text)) for text in batch]
        assert encoder.decode(encoded) == [
            library(name).decode(ids_of(name, text), False) for text in batch
        ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encodes_batches_without_words(name):
    encoder = bpe.BpeEncoder(Path(get_tokenizer_path(name)).read_text())
    for texts in ([""], [" \n ", ""], ["\u2003"], ["<|endoftext|>"]):
        assert encoder.encode([text.encode() for text in texts]) == [
            pack_token_ids(ids_of(name, text)) for text in texts
        ]


def test_token_counts_match_reference_with_and_without_lookup_table():
    counter = TokenCounter(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    texts = generate_fuzz_texts(6000)
    expected = [len(ids_of(BYTE_TOKENIZER, text)) for text in texts]
    utf8_texts = [text.encode() for text in texts]
    assert counter.count(utf8_texts, TokenCountTable({})).tolist() == expected
    lookup_table = TokenCountTable(
        {
            pretoken: n_tokens
            for pretoken, n_tokens in counter.cache.items()
            if len(pretoken) < 16
        }
    )
    counter.cache.clear()
    assert counter.count(utf8_texts, lookup_table).tolist() == expected
    assert min(map(len, counter.cache)) == 16
    assert counter.count([b""], lookup_table).tolist() == [0]


def test_stream_vbyte_round_trips_with_minimal_byte_widths():
    values = np.array([0, 256, 65_536, 2**32 - 1, 255])
    control, data = stream_vbyte.pack(values)
    assert (control, data.hex(" ")) == (
        bytes([0b11100100, 0]),
        "00 00 01 00 00 01 ff ff ff ff ff 00 00 00",
    )
    assert stream_vbyte.unpack(control, data, len(values)).tolist() == values.tolist()


def test_encodes_and_decodes_edge_case_rows(spark):
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    tokenized_docs = [
        (doc_id, ids_of(WORD_TOKENIZER, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (
            doc_id,
            len(ids),
            pack_token_ids(ids),
            library(WORD_TOKENIZER).decode(ids, False),
        )
        for doc_id, ids in tokenized_docs
    ]
    assert_same_rows(
        bpe.encode(
            make_documents(spark, EDGE_CASE_ROWS), tokenizer_path, with_decoded=True
        ),
        expected,
    )
    assert_same_rows(
        bpe.decode(
            bpe.encode(make_documents(spark, EDGE_CASE_ROWS), tokenizer_path),
            tokenizer_path,
        ),
        [row[::3] for row in expected],
    )


def test_count_tokens_handles_edge_case_rows(spark):
    result_df = count_tokens(
        make_documents(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(BYTE_TOKENIZER),
        40,
        sample_bytes=500_000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(BYTE_TOKENIZER, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df, expected)


def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = tmp_path / "100% of tokens"
    write_token_files(
        make_documents(spark, EDGE_CASE_ROWS[::-1]),
        str(output_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        70_000,
        100,
    )
    sequences = [[*ids_of(WORD_TOKENIZER, text), 70_000] for _, text in EDGE_CASE_ROWS]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for (doc_id, _), offset, ids in zip(EDGE_CASE_ROWS, offsets, sequences)
    ]
    assert_same_rows(read_token_files(spark, str(output_dir)), expected)

    counts = Counter(token_id for ids in sequences for token_id in ids)
    shards = sorted(output_dir.glob("*.svb"))
    counts_by_rank = [
        counts[token_id]
        for token_id in np.fromfile(output_dir / "ranking.u32", "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    assert (
        len(shards) == 4
        and sum(shard.stat().st_size for shard in shards) < 1.3 * counts.total()
    )

    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, []),
            str(output_dir),
            get_tokenizer_path(WORD_TOKENIZER),
            1,
        )
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert count_tokens(
        make_documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
    ).isEmpty()
