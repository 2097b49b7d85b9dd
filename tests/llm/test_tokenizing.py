"""Test encoding, decoding and token counting against the tokenizers library."""

import hashlib
import json
import random
import time
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import bpe, queries
from tallyline.llm.recipes import BYTE_TOKENIZER, WORD_TOKENIZER
from tallyline.llm.token_counts import TokenCounter, count_tokens
from tallyline.llm.vocabulary import (
    BYTE_SYMBOLS,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from tallyline.llm.workers import MemoCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_sample_rows,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
fragments = st.sampled_from(
    [" ", "  ", "\n", "\u00a0", "'s", "The", "e\u0301", "<|endoftext|>", "7", "!"]
)
texts = st.lists(fragments | st.text(max_size=6), max_size=12).map("".join)


@cache
def tools(name):
    definition = read_tokenizer_definition(resolve_tokenizer_path(name))
    components = (
        bpe.BacktrackingEncoder(definition),
        bpe.OffsetDecoder(definition),
        TokenCounter(definition),
    )
    return Tokenizer.from_file(resolve_tokenizer_path(name)), *components


def encode_with_library(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def make_tokenizer_with_merges(merges):
    """Return the byte tokenizer definition with its merge rules replaced by ``merges``."""
    definition = read_tokenizer_definition(resolve_tokenizer_path(BYTE_TOKENIZER)) | {
        "added_tokens": []
    }
    tokens = dict.fromkeys([*BYTE_SYMBOLS, *map("".join, merges)])
    definition["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return definition


@parametrize_tokenizers
@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_encoding_and_token_count_match_reference(name, text):
    reference, encoder, _, counter = tools(name)
    expected = encode_with_library(reference, text)
    assert np.frombuffer(encoder.encode(text), "i").tolist() == expected
    assert counter.count(text) == len(expected)


@parametrize_tokenizers
@settings(max_examples=200, deadline=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 51_000), max_size=8), max_size=4
    )
)
def test_decoding_matches_reference(name, lists):
    reference, _, decoder, _ = tools(name)
    expected = [reference.decode(ids, skip_special_tokens=False) for ids in lists]
    assert decoder.decode(pa.array(lists, pa.list_(pa.int32()))) == expected


@pytest.mark.parametrize("seed", range(8))
def test_backtracking_matches_reference_with_conflicting_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            merges.append(pair)
            tokens.append("".join(pair))
    definition = make_tokenizer_with_merges(merges)
    reference = Tokenizer.from_str(json.dumps(definition))
    encoder = bpe.BacktrackingEncoder(definition)
    for _ in range(300):
        text = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        assert np.frombuffer(encoder.encode(text), "i").tolist() == encode_with_library(
            reference, text
        )


@parametrize_tokenizers
def test_latin_character_tokenization_matches_reference(name):
    reference, encoder, _, counter = tools(name)
    text = " ".join(f"{char} A{char}b. {char}?!" for char in map(chr, range(0x250)))
    assert np.frombuffer(encoder.encode(text), "i").tolist() == encode_with_library(
        reference, text
    )
    assert counter.count(text) == len(encode_with_library(reference, text))


def test_encodes_very_long_word_in_linear_time():
    reference, encoder, _, _ = tools(WORD_TOKENIZER)
    word = "".join(random.Random(1).choices("aenst", k=300_000))
    start = time.process_time()
    ids = np.frombuffer(encoder.encode(word), "i").tolist()
    assert time.process_time() - start < 20
    assert ids == encode_with_library(reference, word)


def test_unreachable_vocab_entry_is_not_counted_as_single_token():
    counter = TokenCounter(
        make_tokenizer_with_merges([["a", "b"], ["b", "c"], ["a", "bc"]])
    )
    assert {"ab", "bc"} <= counter.whole_words and "abc" not in counter.whole_pre_tokens
    assert counter.count("abc") == 2


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = make_tokenizer_with_merges([["a", "Ġ"], ["aĠ", "b"]])
    definition["pre_tokenizer"] |= {"use_regex": False}
    assert TokenCounter(definition).count("a ba b") == 2
    assert len(bpe.BacktrackingEncoder(definition).encode("a ba b")) == 8


def test_rejects_model_with_bpe_dropout(tmp_path):
    definition = make_tokenizer_with_merges([])
    definition["model"]["dropout"] = 0.1
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        read_tokenizer_definition(path)


def test_memo_cache_respects_capacity():
    memo = MemoCache(str.upper, capacity=3, longest=2)
    assert [memo[word] for word in ("a", "b", "c", "d", "long")] == [
        "A",
        "B",
        "C",
        "D",
        "LONG",
    ]
    assert memo == {"d": "D"}


@parametrize_tokenizers
def test_edge_case_texts_match_reference_on_spark(spark, name):
    reference = tools(name)[0]
    path = resolve_tokenizer_path(name)
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    decoded_rows = collect_by_id(bpe.decode(bpe.encode(docs_df, path), path))
    count_rows = collect_by_id(count_tokens(docs_df, path))
    single_pass_rows = collect_by_id(bpe.encode_and_decode(docs_df, path))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = encode_with_library(reference, text)
        assert single_pass_rows[doc_id][2:] == (
            len(ids),
            np.array(ids, "<u4").tobytes(),
            decoded_rows[doc_id].decoded,
        )
        assert decoded_rows[doc_id][1:] == (
            text,
            ids,
            len(ids),
            reference.decode(ids, skip_special_tokens=False),
        )
        assert count_rows[doc_id][1:] == (text, len((text or "").encode()), len(ids))


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(0, None), (1, [None, -4, 64, 10**6])], "doc_id long, ids array<int>"
    )
    decoded_rows = collect_by_id(
        bpe.decode(ids_df.coalesce(1), resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    assert [decoded_rows[0].decoded, decoded_rows[1].decoded] == ["", "a"]


def test_sample_documents_round_trip(spark, small_tables):
    reference = tools(WORD_TOKENIZER)[0]
    rows_by_id = collect_by_id(queries.bpe_round_trip(spark, small_tables))
    for doc in read_sample_rows(small_tables, "documents"):
        ids = encode_with_library(reference, doc["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert rows_by_id.pop(doc["doc_id"])[1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
    assert not rows_by_id


def test_sample_document_token_counts_match_reference(spark, small_tables):
    reference = tools(BYTE_TOKENIZER)[0]
    rows_by_id = collect_by_id(queries.document_token_counts(spark, small_tables))
    for doc in read_sample_rows(small_tables, "documents"):
        count = len(encode_with_library(reference, doc["text"]))
        assert rows_by_id.pop(doc["doc_id"])[1:] == (
            len(doc["text"].encode()),
            count,
            count > 1024,
        )
    assert not rows_by_id
