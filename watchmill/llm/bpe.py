"""Byte-level byte-pair encoding (BPE) with a pretrained vocabulary (Sennrich, Haddow and Birch, 2016).

Each word starts as a doubly linked list of its bytes. A priority queue orders adjacent pairs by merge rank, and
entries invalidated by an earlier merge are skipped when popped. Decoding concatenates the tokens' bytes. Each task
caches its results to avoid re-encoding repeated words.
"""

import base64
import json
import re
from array import array
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from watchmill.llm.batches import (
    BatchFunction,
    to_binary_array,
    to_bytes_and_offsets,
    map_column_in_batches,
    valid_utf8_text,
)

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The reference tokenizers treat them as non-alphanumeric.
_NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Chunk boundaries never fall inside a special token that matches this pattern.
_SPECIAL_TOKEN = r"[<\[][^ \n.,]+"

_CACHE_BYTES = 24 << 20
_PLACE_BITS = 32
_PLACE_MASK = (1 << _PLACE_BITS) - 1


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every id, the (left, right, merged) ids of the merges by rank, and the special tokens' ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    visible_symbols = {
        chr(byte): byte for byte in range(256) if byte not in invisible_bytes
    }
    return visible_symbols | {
        chr(256 + index): byte for index, byte in enumerate(invisible_bytes)
    }


def _build_vocabulary(
    id_to_bytes: dict[int, bytes],
    merges: list[tuple[int, int, int]],
    special_tokens: dict[str, int],
) -> Vocabulary:
    id_to_bytes = id_to_bytes | {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    return Vocabulary(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        merges,
        special_tokens,
    )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a plain byte-level BPE ``tokenizer.json``, rejecting any option that would change the token ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or not all(
            re.fullmatch(_SPECIAL_TOKEN, token["content"]) for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    ids = model["vocab"]
    symbol_to_byte = _build_symbol_to_byte_map()
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {
        token_id: bytes(map(symbol_to_byte.__getitem__, token))
        for token, token_id in ids.items()
        if token not in special_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return _build_vocabulary(
        id_to_bytes,
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        special_tokens,
    )


def load_ranks(
    path: str, special_tokens: Mapping[str, int] | None = None
) -> Vocabulary:
    """Load a ``.tiktoken`` file (one base64 token and rank per line), assuming ``WORD_PATTERN`` pre-tokenization.

    A token's rank is also its id, and any two tokens that concatenate to a third merge at that token's rank. The
    format does not store special tokens, so pass them in ``special_tokens`` with ids that the file does not use.
    """
    special_tokens = dict(special_tokens or {})
    with open(path, "rb") as file:
        ids = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, file))
        }
    id_to_bytes = {token_id: token for token, token_id in ids.items()}
    if any(
        token_id in id_to_bytes or not re.fullmatch(_SPECIAL_TOKEN, token)
        for token, token_id in special_tokens.items()
    ):
        raise ValueError(
            "A special token needs a free id, opens with < or [, and holds no space, stop or comma."
        )
    merges = [
        (ids[token[:split_pos]], ids[token[split_pos:]], token_id)
        for token_id, token in sorted(id_to_bytes.items())
        for split_pos in range(1, len(token))
        if token[:split_pos] in ids and token[split_pos:] in ids
    ]
    return _build_vocabulary(id_to_bytes, merges, special_tokens)


class _ArrowCache:
    """Memoizes a bytes-to-bytes function in an Arrow table, which uses a quarter of the memory of a dict."""

    def __init__(self, compute: Callable[[bytes], bytes]):
        self._compute = compute
        self._known = self._entries(pa.array([], pa.large_binary()))

    def _entries(self, keys: pa.Array) -> pa.Table:
        values = pa.array(
            map(self._compute, keys.to_numpy(zero_copy_only=False)), pa.large_binary()
        )
        return pa.table({"key": keys, "value": values})

    def look_up(self, keys: pa.Array) -> pa.Array:
        """Return each key's value. Hash tables are built only on ``keys``; cached keys are scanned without copying."""
        while self._known.nbytes > _CACHE_BYTES:
            # Evict the newer half, since frequent keys tend to be cached first.
            self._known = self._known[: len(self._known) // 2]
        encoded_keys = keys.dictionary_encode()
        positions = pc.index_in(self._known["key"], encoded_keys.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded_keys.dictionary)), hits)
        cached = self._known["value"].filter(positions.is_valid())
        computed = self._entries(encoded_keys.dictionary.take(misses))
        self._known = pa.concat_tables([self._known, computed])
        values = pa.chunked_array(
            cached.chunks + computed["value"].chunks, cached.type
        ).combine_chunks()
        return values.take(np.argsort(np.concatenate([hits, misses]))).take(
            encoded_keys.indices
        )


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a ``WORD_PATTERN`` splitter for Unicode 16.0. A range check lets Latin letters skip the exclusion list."""
    excluded = re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CHARACTERS
    )
    pattern = re.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{excluded[0]}-{excluded[-1]}&&{excluded}]]",
        WORD_PATTERN,
    )
    return regex.compile(pattern, regex.VERSION1).findall


class _Encoder:
    """Encodes text into token ids packed as 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = vocabulary.special
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._split_special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split
        self._find_words = _build_pretokenizer()
        self._is_one_word = re.compile(rb" ?[A-Za-z]+").fullmatch
        byte_to_id = {
            token: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        self._byte_ids = [byte_to_id[bytes([byte])] for byte in range(256)]
        # Sentinel id that never merges. It marks both ends of a word and replaces symbols consumed by a merge.
        self._void = len(vocabulary.tokens)
        self._ranks = [{} for _ in range(self._void + 1)]
        for rank, (left, right, _) in enumerate(vocabulary.merges):
            self._ranks[left][right] = rank << _PLACE_BITS
        self._merged = [merged for _, _, merged in vocabulary.merges]
        multibyte_spaces = regex.findall(r"\s", "".join(map(chr, range(0x80, 0x3001))))
        self._space_endings = [
            int.from_bytes(space.encode()[-2:]) for space in multibyte_spaces
        ]

    def _merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word, lowest rank first, breaking ties by leftmost position."""
        ranks, sentinel = self._ranks, self._void
        symbols = [*map(self._byte_ids.__getitem__, word), sentinel]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        queue = [
            rank | pos
            for pos in range(len(word) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left = entry & _PLACE_MASK
            right = next_pos[left]
            if ranks[symbols[left]].get(symbols[right]) != entry - left:
                continue
            symbols[left] = symbol = self._merged[entry >> _PLACE_BITS]
            symbols[right] = sentinel
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            if (rank := ranks[symbols[before]].get(symbol)) is not None:
                heappush(queue, rank | before)
            if (rank := ranks[symbol].get(symbols[after])) is not None:
                heappush(queue, rank | left)
        return [symbol for symbol in symbols if symbol != sentinel]

    def encode_chunk(self, chunk: bytes) -> bytes:
        """Encode one chunk into packed token ids."""
        if self._is_one_word(chunk):
            return array("I", self._merge(chunk)).tobytes()
        ids = []
        for part in self._split_special(chunk.decode()):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in self._find_words(part):
                    ids += self._merge(word.encode())
        return array("I", ids).tobytes()

    def chunk_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries that never split a word and can be detected from three bytes of context.

        Texts are split at the start of whitespace, after a single newline, and between a letter and a period or comma.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        inner = data[2:-1]
        space_starts = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 2
        prev_two_bytes = (
            data[space_starts - 2].astype(np.uint16) << 8 | data[space_starts - 1]
        )
        space_starts = space_starts[
            (data[space_starts - 1] > ord(" "))
            & ~np.isin(prev_two_bytes, self._space_endings)
        ]
        line_starts = space_starts[data[space_starts] == ord("\n")] + 1
        punct_starts = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 2
        for positions in (
            space_starts,
            line_starts[_is_letter(data[line_starts])],
            punct_starts[_is_letter(data[punct_starts - 1])],
        ):
            is_boundary[positions] = True
        return np.flatnonzero(is_boundary)


def _is_letter(data: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(data.view("S1"))


def _encode(
    texts: pa.Array, encoder: _Encoder, cache: _ArrowCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and each text's offset into them."""
    data, offsets = to_bytes_and_offsets(texts)
    bounds = encoder.chunk_bounds(data, offsets)
    packed, chunk_offsets = to_bytes_and_offsets(
        cache.look_up(to_binary_array(data, bounds))
    )
    return packed.view(np.int32), chunk_offsets[np.searchsorted(bounds, offsets)] // 4


def _decode(ids: np.ndarray, offsets: np.ndarray, tokens: pa.Array) -> pa.Array:
    """Decode concatenated token ids into texts. Inverse of ``_encode``."""
    data, token_offsets = to_bytes_and_offsets(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    raw_texts = to_binary_array(data, token_offsets[offsets])
    try:
        return raw_texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()],
            pa.string(),
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's text and return the ``keep`` columns, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary of little-endian 32-bit integers if ``packed``. ``round_trip`` adds a ``decoded``
    column with the ids decoded back to text. Special tokens are never inserted, but any in the text map to their ids.

    Null and empty texts produce no ids. Texts and words are never truncated, duplicate rows are encoded identically,
    and empty input returns an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def make_batch_encoder() -> BatchFunction:
        encoder = _Encoder(Vocabulary(**broadcast_vocab.value))
        cache = _ArrowCache(encoder.encode_chunk)
        tokens = pa.array(broadcast_vocab.value["tokens"], pa.large_binary())

        def encode_batch(texts: pa.Array) -> list:
            ids, offsets = _encode(texts, encoder, cache)
            column = (
                to_binary_array(ids.astype("<u4"), 4 * offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            )
            return [np.diff(offsets), column] + (
                [_decode(ids, offsets, tokens)] if round_trip else []
            )

        return encode_batch

    output_schema = f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}{', decoded string' if round_trip else ''}"
    return map_column_in_batches(
        docs, valid_utf8_text(), make_batch_encoder, output_schema, keep
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """For every row: its ``keep`` columns and the ``text`` that its array of ``ids`` spells, special tokens included.

    Null and unknown ids spell nothing, and so does a null array. Bytes that are not UTF-8 become U+FFFD.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def make_batch_decoder() -> BatchFunction:
        tokens = pa.array(broadcast_tokens.value, pa.large_binary())

        def decode_batch(ids: pa.Array) -> list:
            offsets = ids.offsets.to_numpy()
            return [
                _decode(
                    ids.flatten().fill_null(-1).to_numpy(), offsets - offsets[0], tokens
                )
            ]

        return decode_batch

    return map_column_in_batches(
        df, coalesce("ids", F.array()), make_batch_decoder, "text string", keep
    )
