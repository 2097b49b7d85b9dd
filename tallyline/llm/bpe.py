"""Backtracking BPE encoder and offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every pair of adjacent tokens is
the encoding of its own text (van Antwerpen and Neubeck, 2024). Instead of replaying merges, the
encoder takes the longest token at each position, checks it against the previous token, and
backtracks when no token is compatible. Only one valid sequence ends at any position, so no
position is entered twice and encoding is linear in the length of the text.
"""

import math
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import TEXT, pack_row, unpack_row
from tallyline.llm.vocabulary import BYTE_SYMBOLS, Vocabulary, read_tokenizer_definition
from tallyline.llm.workers import (
    MemoCache,
    unpack_token_ids,
    broadcast_model,
    iter_slices,
)

_ID_TYPE = np.dtype("<u4")
_NO_TOKEN = -1
_BASE_RANK = -1  # rank of single-symbol tokens, which exist before any merge
_WORD_END_SHIFT = (
    0x200  # code point offset from a byte symbol to its end-of-word variant
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full text, adding the token ``ids`` and their count, ``n_tokens``.

    The ids match those of the ``tokenizers`` library without surrounding special tokens. Null
    and empty texts have no ids. Rows are encoded independently without a shuffle, so duplicate
    rows are preserved and text size is limited only by task memory.
    """
    encoder = broadcast_model(
        docs.sparkSession,
        BacktrackingEncoder(read_tokenizer_definition(tokenizer_path)),
    )

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            yield unpack_token_ids(
                [encoder.value.encode(text) for text in texts.to_pylist()], _ID_TYPE
            )

    # Spark inlines a deterministic UDF into each UDF that reads its result, which would repeat the encoding.
    encode_once = encode_udf.asNondeterministic()
    return docs.withColumn("ids", encode_once(F.expr(TEXT))).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped. A null or empty array decodes to an empty string.
    """
    decoder = broadcast_model(
        df.sparkSession, OffsetDecoder(read_tokenizer_definition(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in iter_slices(batches):
            yield pa.array(decoder.value.decode(id_lists), pa.string())

    return df.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, using only one Python worker per task.

    Adds ``n_tokens``, ``decoded`` and ``packed_ids`` (little-endian unsigned 32-bit integers).
    """
    definition = read_tokenizer_definition(tokenizer_path)
    codec = broadcast_model(
        docs.sparkSession, (BacktrackingEncoder(definition), OffsetDecoder(definition))
    )

    @F.arrow_udf("packed_ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = codec.value
        for texts in iter_slices(batches):
            ids = [encoder.encode(text) for text in texts.to_pylist()]
            columns = [ids, decoder.decode(unpack_token_ids(ids, _ID_TYPE))]
            yield pa.StructArray.from_arrays(columns, ["packed_ids", "decoded"])

    round_tripped = pack_row(docs, round_trip_udf(F.expr(TEXT)).alias("coded"))
    with_counts = round_tripped.selectExpr(
        "row", "coded.*", "length(coded.packed_ids) div 4 AS n_tokens"
    )
    return unpack_row(with_counts, "n_tokens", "packed_ids", "decoded")


class BacktrackingEncoder:
    """BPE encoder that produces the same ids as applying the tokenizer's merges in order."""

    def __init__(self, definition: dict):
        model = definition["model"]
        token_to_id = model["vocab"]
        self._vocabulary = Vocabulary(definition)
        self._word_end = model["end_of_word_suffix"] or ""

        symbols_by_id = self._base_spellings(token_to_id)
        self._rank = dict.fromkeys(symbols_by_id, _BASE_RANK)
        self._halves, self._merge_rank = {}, {}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        for rank, (left, right) in enumerate(merges):
            if (
                max(
                    token_ranks.get(left, _BASE_RANK),
                    token_ranks.get(right, _BASE_RANK),
                )
                > rank
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} precedes that of one of its halves."
                )
            pair = (token_to_id[left], token_to_id[right])
            token_id = token_to_id[left + right]
            # Skip unreachable tokens, where earlier merges prevent the pair from ever being adjacent.
            if (
                pair[0] in symbols_by_id
                and pair[1] in symbols_by_id
                and self._stay_apart(pair)
            ):
                self._rank[token_id], self._halves[token_id], self._merge_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )
                symbols_by_id[token_id] = (
                    symbols_by_id[pair[0]] + symbols_by_id[pair[1]]
                )
        self._index(symbols_by_id)

    def _base_spellings(self, token_to_id: dict[str, int]) -> dict[int, str]:
        symbols = {symbol: symbol for symbol in BYTE_SYMBOLS}
        symbols |= {
            symbol + self._word_end: self._closed(symbol) for symbol in BYTE_SYMBOLS
        }
        if not symbols.keys() <= token_to_id.keys():
            raise ValueError("The vocabulary must have a token for every byte.")
        return {token_to_id[token]: symbol for token, symbol in symbols.items()}

    def _closed(self, symbols: str) -> str:
        return (
            symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)
            if self._word_end
            else symbols
        )

    def _index(self, symbols_by_id: dict[int, str]) -> None:
        """Record each token's length and longest proper prefix, and build the Aho-Corasick automaton.

        The automaton reports matches by end position, so it runs on reversed input to get start positions.
        """
        ids = {symbols: token_id for token_id, symbols in symbols_by_id.items()}
        self._length = [0] * (max(symbols_by_id) + 1)
        self._next_shorter = [_NO_TOKEN] * len(self._length)
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id, symbols in symbols_by_id.items():
            prefixes = (symbols[:end] for end in range(len(symbols) - 1, 0, -1))
            self._next_shorter[token_id] = next(
                (ids[p] for p in prefixes if p in ids), _NO_TOKEN
            )
            self._length[token_id] = len(symbols)
            self._backwards.add_word(symbols[::-1], token_id)
        self._backwards.make_automaton()

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether two tokens are compatible, meaning that no merge crosses their boundary.

        Undoes their merges in reverse rank order. At each step, the two boundary tokens must not
        have a merge that precedes the one just undone. Ties are resolved leftmost first.
        """
        left, right = pair
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] > _BASE_RANK:
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    @cached_property
    def _compatible(self) -> MemoCache:
        """Pair-compatibility cache, filled lazily because few of the possible pairs ever occur."""
        return MemoCache(self._stay_apart, capacity=300_000)

    @cached_property
    def _word_ids(self) -> MemoCache:
        return self._vocabulary.memoized(self._encode_pre_tokens)

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text``, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._word_ids.__getitem__, self._vocabulary.words(text)))

    def _encode_pre_tokens(self, pre_tokens: list[str | int]) -> bytes:
        ids = []
        for pre_token in pre_tokens:
            ids += (
                [pre_token]
                if isinstance(pre_token, int)
                else self._backtrack(self._closed(pre_token))
            )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, symbols: str) -> list[int]:
        # Positions count down to 0 at the last symbol. The longest match at a position is reported first.
        longest_match = dict(reversed(list(self._backwards.iter(symbols[::-1]))))
        compatible = self._compatible
        length = self._length
        next_shorter = self._next_shorter
        ids = []
        position = len(symbols) - 1
        token_id = longest_match[position]
        while True:
            if token_id == _NO_TOKEN:
                token_id = ids.pop()
                position += length[token_id]
            elif not ids or compatible[ids[-1], token_id]:
                ids.append(token_id)
                position -= length[token_id]
                if position < 0:
                    return ids
                token_id = longest_match[position]
                continue
            token_id = next_shorter[token_id]


class OffsetDecoder:
    """Decoder backed by a contiguous buffer of token bytes and a start offset for each token id."""

    def __init__(self, definition: dict):
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        decoder = definition["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"A decoder of type {decoder['type']} is not supported.")
        # Without a decoder, the raw token strings are joined with spaces.
        self._separator = b"" if decoder else b" "
        self._unknown = max(id_to_token) + 1
        entries = [b""] * (self._unknown + 1)
        for token_id, token in id_to_token.items():
            entries[token_id] = self._separator + (
                _token_to_bytes(token) if decoder else token.encode()
            )
        self._offsets = np.cumsum([0, *map(len, entries)], dtype=np.int64)
        self._bytes = b"".join(entries)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        table = pa.Array.from_buffers(pa.large_binary(), self._unknown + 1, buffers)
        _, token_offsets, content = table.take(ids).buffers()
        list_offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()]
        )
        text_offsets = np.frombuffer(token_offsets, np.int64)[list_offsets]
        text = memoryview(content)
        separator_len = len(self._separator)
        return [
            str(text[start + separator_len : end], "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        ]


def _token_to_bytes(token: str) -> bytes:
    byte_values = [BYTE_SYMBOLS.find(symbol) for symbol in token]
    return token.encode() if -1 in byte_values else bytes(byte_values)
