"""Test BPE encoding and decoding against the tokenizers and tiktoken libraries."""

import base64
import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_docs_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_rows
from watchmill.llm import bpe, queries
from watchmill.llm.bpe import WORD_PATTERN, decode, encode, load_ranks, load_vocabulary


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return queries.default_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, queries.VOCABULARY_FILE))


def assert_encoding_matches_reference(spark, vocabulary, reference_tokenizer, rows):
    result = encode(
        with_conflicting_columns(create_docs_df(spark, rows)),
        vocabulary,
        keep=["doc_id", "ids"],
        round_trip=True,
    )
    texts = [text or "" for _, text in rows]
    encodings = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    expected_rows = sort_rows(
        (row[0], len(encoding.ids), encoding.ids, text)
        for row, encoding, text in zip(rows, encodings, texts)
    )
    assert [
        actual[3][:80]
        for actual, expected in zip(collect_rows(result), expected_rows, strict=True)
        if actual != expected
    ] == []


def test_encodes_edge_cases_and_very_long_words(spark, vocabulary, library):
    assert_encoding_matches_reference(
        spark,
        vocabulary,
        library,
        [*EDGE_CASE_DOCS, (1, "a" * 100_001), (2, " " * 50_000 + "ab" * 9_000)],
    )


def test_encodes_whitespace_contractions_and_special_tokens(spark, vocabulary, library):
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u2003\u3000'à.7🙂漢",
        " ",
        " ",
        "the",
        "'ll",
        "s",
        "====",
        "<|endoftext|>",
        "<|end",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    assert_encoding_matches_reference(
        spark, vocabulary, library, list(enumerate(texts))
    )


def test_assigned_and_unassigned_code_points_match_reference(
    spark, vocabulary, library
):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        " ".join(f"{char}'s\n\n{char}" for char in chars[offset::200])
        for offset in range(200)
    ]
    assert_encoding_matches_reference(
        spark, vocabulary, library, list(enumerate(texts))
    )


def test_decodes_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=rng.randint(0, 9))
        for _ in range(2_000)
    ]
    df = create_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(-2, None), (-1, [64, None, -5, 65]), *enumerate(id_lists)],
    )
    expected = [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert collect_rows(decode(df, vocabulary)) == [(-2, ""), (-1, "ab"), *expected]


def test_full_cache_evicts_newest_keys(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1_000)
    keys = [b"key %d" % n for n in range(100)]
    cache_misses = []
    cache = bpe._ArrowCache(lambda key: cache_misses.append(key) or key.upper())
    for batch in keys * 2, keys[::-1]:
        assert cache.look_up(pa.array(batch, pa.large_binary())).to_pylist() == [
            key.upper() for key in batch
        ]
    assert (cache_misses.count(keys[0]), cache_misses.count(keys[-1])) == (1, 2)


def test_rejects_non_byte_level_vocabulary(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_files_match_tiktoken_on_edge_cases_and_all_tokens(
    spark, tokenizer_dir, name
):
    path = os.path.join(tokenizer_dir, name)
    special_tokens = {"<|endoftext|>": 50_256}
    with open(path, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    reference_tokenizer = tiktoken.Encoding(
        name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens
    )
    tokens = [*special_tokens, *(token.decode(errors="ignore") for token in ranks)]
    rng = random.Random(2)
    concatenated = ["".join(rng.choices(tokens, k=20)) for _ in range(2_000)]
    texts = [*tokens, *concatenated, *(text or "" for _, text in EDGE_CASE_DOCS)]
    result = encode(
        create_docs_df(spark, list(enumerate(texts))),
        load_ranks(path, special_tokens),
        round_trip=True,
    ).toArrow()
    assert result.sort_by("doc_id").select(["ids", "decoded"]).to_pydict() == {
        "ids": [
            reference_tokenizer.encode(text, allowed_special="all") for text in texts
        ],
        "decoded": texts,
    }


@pytest.mark.parametrize("special", [{"<taken>": 7}, {"two words": 50_256}])
def test_rejects_invalid_special_tokens(tokenizer_dir, special):
    with pytest.raises(ValueError, match="special token"):
        load_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), special)


def test_empty_input_and_null_text(spark, vocabulary):
    assert (
        decode(encode(create_docs_df(spark, []), vocabulary), vocabulary).count() == 0
    )
    assert collect_rows(
        decode(encode(create_docs_df(spark, [(1, None)]), vocabulary), vocabulary)
    ) == [(1, "")]


def test_query_matches_reference_on_sample_data(spark, small_tables, library):
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert collect_rows(queries.bpe_round_trip(spark, small_tables)) == sorted(expected)
