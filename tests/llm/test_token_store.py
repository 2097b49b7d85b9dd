"""Test lossless token store round trips through bulk reads and single-document lookups."""

import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tallyline.llm import queries
from tallyline.llm.recipes import WORD_TOKENIZER
from tallyline.llm.token_store import TokenStore, write_token_store
from tallyline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda text, end_id=2: tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids + [end_id]


@pytest.fixture(scope="module")
def stored(spark, small_tables, tmp_path_factory):
    """Write short and edge-case texts with non-contiguous IDs to a multi-shard store."""
    lines = [
        line
        for doc in read_sample_rows(small_tables, "documents")[:300]
        for line in doc["text"].split("\n")
    ]
    texts = dict(zip(range(-50, 10**6, 7), EDGE_CASE_TEXTS + lines))
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = create_documents_df(session, list(texts.values()), list(texts))
    return (
        texts,
        store_dir,
        write_token_store(
            docs_df, str(store_dir), resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
        ),
    )


def test_reads_all_documents_with_start_offsets(spark, stored, ids_of):
    texts, _, store = stored
    rows_by_id = collect_by_id(store.read(spark))
    offset = 0
    for doc_id, text in texts.items():
        assert rows_by_id.pop(doc_id)[1:] == (offset, ids_of(text))
        offset += len(ids_of(text))
    assert not rows_by_id
    assert (store.manifest["documents"], store.manifest["tokens"]) == (
        len(texts),
        offset,
    )


def test_shards_are_standard_zstd_frames_in_doc_id_order(stored, ids_of):
    texts, store_dir, store = stored
    shards = sorted((store_dir / "shards").iterdir())
    assert len(shards) == store.manifest["shards"] > 1
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zstd").read_bytes()
    )
    frames = b"".join(shard.read_bytes() for shard in shards)
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(frames, read_across_frames=True)
        .read()
    )
    serialized = [np.array(ids_of(text), "<u2").tobytes() for text in texts.values()]
    assert decompressed == b"".join(serialized)
    no_dict_compressor = zstandard.ZstdCompressor(write_checksum=True)
    assert len(frames) < 0.85 * sum(
        len(no_dict_compressor.compress(ids)) for ids in serialized
    )


def test_point_lookups_and_filtered_reads(spark, stored, ids_of):
    texts, store_dir, store = stored
    assert TokenStore(str(store_dir)).document(650).tolist() == ids_of(texts[650])
    with pytest.raises(KeyError):
        store.document(651)
    selected = {
        doc_id: row.ids
        for doc_id, row in collect_by_id(store.read(spark, "doc_id % 5 = 0")).items()
    }
    assert selected == {
        doc_id: ids_of(text) for doc_id, text in texts.items() if doc_id % 5 == 0
    }


def test_rejects_mismatched_compression_dictionary(stored, tmp_path):
    (tmp_path / "manifest.json").write_bytes((stored[1] / "manifest.json").read_bytes())
    (tmp_path / "dictionary.zstd").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(str(tmp_path))


def test_write_fails_if_directory_exists(spark, stored):
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, ["a"]),
            str(stored[1]),
            resolve_tokenizer_path(WORD_TOKENIZER),
            end_id=2,
        )


def test_supports_duplicate_and_null_doc_ids_and_large_end_id(spark, tmp_path, ids_of):
    docs_df = create_documents_df(spark, ["one", "one", "two words"], [4, 4, None])
    store = write_token_store(
        docs_df,
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=70_000,
    )
    one_word_ids = ids_of("one", 70_000)
    two_word_ids = ids_of("two words", 70_000)
    assert store.read(spark).orderBy("start").collect() == [
        (None, 0, two_word_ids),
        (4, 3, one_word_ids),
        (4, 5, one_word_ids),
    ]


def test_sample_documents_round_trip(spark, small_tables, ids_of):
    rows_by_id = collect_by_id(queries.stored_token_ids(spark, small_tables))
    offset = 0
    for doc in sorted(
        read_sample_rows(small_tables, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(ids_of(doc["text"]), "<u4")
        assert rows_by_id.pop(doc["doc_id"])[1:] == (offset, len(ids), zlib.crc32(ids))
        offset += len(ids)
    assert not rows_by_id
