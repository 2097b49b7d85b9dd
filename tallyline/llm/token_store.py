"""Compressed on-disk storage for token ids, with random access by document.

Short documents compress poorly on their own, and a single compressed stream is not seekable. Each
document is therefore a separate zstandard frame, and all frames share one trained dictionary::

    dictionary.zstd   the compression dictionary
    shards/*.zst      concatenated frames, in ascending doc_id order
    index/*.parquet   one row per document: doc_id, start, n_tokens, shard, offset and length
    manifest.json     the dictionary's SHA-256, the token id dtype and the totals

``start`` is the document's global token offset. The manifest is written last, so a store without
one is incomplete. Each task attempt writes a uniquely named shard, and only the attempt that Spark
commits is indexed, so a lost executor leaves at most an orphaned file.
"""

import hashlib
import json
import os
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyline.functions.columns import alias_columns
from tallyline.llm.corpus import TEXT
from tallyline.llm.vocabulary import Vocabulary, read_tokenizer_definition
from tallyline.llm.workers import (
    MemoCache,
    unpack_token_ids,
    broadcast_model,
    distribute_library,
    iter_slices,
)
from tallyline.operators.keyed import join_lookup
from tallyline.operators.ordered import by_id, with_running_totals
from tallyline.sources.folders import exists, qualify_path
from tallyline.sources.scratch import materialize

COMPRESSION_LEVEL = 3
SHORT_TEXT_BYTES = (
    8192  # Longer documents gain little from a dictionary, so training skips them.
)

_FRAME_INT_COLUMNS = ("doc_id", "part", "offset", "length", "before", "n_tokens")
_FRAME_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _FRAME_INT_COLUMNS), ("shard", pa.string())]
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 2000,
) -> "TokenStore":
    """Tokenize each text in full, append ``end_id`` and write a store to ``folder``, which must not exist.

    The dictionary is trained on at most ``sample_documents`` short documents, sampled by hash. Null
    and empty texts encode to just ``end_id``. Every row is stored, sorted by ``doc_id`` with nulls
    first and ties broken by text hash. Empty input produces a valid, empty store.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    folder = qualify_path(spark, folder)
    texts = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", f"{TEXT} AS text")
    serializer = IdSerializer(read_tokenizer_definition(tokenizer_path), end_id)
    serializer_bc = broadcast_model(spark, serializer)
    samples = [
        serializer.serialize(text)
        for text in _sample_short_texts(texts, sample_documents)
    ]
    dictionary = _train_dictionary(samples, dictionary_bytes)

    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(f"{root}/shards")
    _write_file(folder, "dictionary.zstd", dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield from _write_shard(
                chain([first_batch], batches), folder, serializer_bc.value, dictionary
            )

    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    frames = materialize(
        sorted_texts.mapInArrow(write_shard, from_arrow_schema(_FRAME_SCHEMA))
    )
    _add_start_offsets(frames).write.parquet(f"{folder}/index")

    totals = frames.agg(
        *alias_columns(
            documents="count(*)",
            tokens="coalesce(sum(n_tokens), 0)",
            shards="count_if(offset = 0)",
        )
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": serializer.id_type.str,
        "end_id": end_id,
    }
    _write_file(
        folder,
        "manifest.json",
        json.dumps(manifest | totals.first().asDict(), indent=2).encode(),
    )
    return TokenStore(folder)


class IdSerializer:
    """Serializes text to the ``tokenizers`` library's ids, using the smallest little-endian dtype."""

    def __init__(self, definition: dict, end_id: int):
        self._vocabulary = Vocabulary(definition)
        max_id = max(end_id, *self._vocabulary.library.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = self._pack([end_id])

    def serialize(self, text: str) -> bytes:
        """Return the packed token ids of ``text``, followed by the end-of-document id."""
        return (
            b"".join(map(self._word_ids.__getitem__, self._vocabulary.words(text)))
            + self._end
        )

    @cached_property
    def _word_ids(self) -> MemoCache:
        return self._vocabulary.memoized(self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: list[str | int]) -> bytes:
        tokenize = self._vocabulary.library.model.tokenize
        ids = []
        for pre_token in pre_tokens:
            ids += (
                [pre_token]
                if isinstance(pre_token, int)
                else [token.id for token in tokenize(pre_token)]
            )
        return self._pack(ids)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)


def _sample_short_texts(texts: DataFrame, max_samples: int) -> list[str]:
    """Sample up to ``max_samples`` short texts, pre-filtering by hash to keep task results small."""
    stride = max(1, texts.count() // (2 * max_samples))
    sampled_texts = (
        texts.selectExpr("text", "xxhash64(doc_id, text) AS draw")
        .where(f"octet_length(text) <= {SHORT_TEXT_BYTES} AND pmod(draw, {stride}) = 0")
        .distinct()
        .orderBy("draw")
    )
    return [row.text for row in sampled_texts.take(max_samples)]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to an empty dictionary, which is still valid.
        return b""


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    serializer: IdSerializer,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard file and yield the frame metadata for each document."""
    task_context = TaskContext.get()
    partition_id = task_context.partitionId()
    shard = f"{partition_id:08d}-{task_context.taskAttemptId()}.zst"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_system, root = _resolve_filesystem(folder)
    offset = token_offset = 0
    with file_system.open_output_stream(
        f"{root}/shards/{shard}", None, buffer_size=2**20
    ) as file:
        for batch in iter_slices(batches):
            entries = []
            for row in batch.to_pylist():
                ids = serializer.serialize(row["text"])
                length = file.write(compressor.compress(ids))
                n_tokens = len(ids) // serializer.id_type.itemsize
                entries.append(
                    (
                        row["doc_id"],
                        partition_id,
                        offset,
                        length,
                        token_offset,
                        n_tokens,
                        shard,
                    )
                )
                offset, token_offset = offset + length, token_offset + n_tokens
            yield pa.record_batch(list(zip(*entries)), schema=_FRAME_SCHEMA)


def _add_start_offsets(frames: DataFrame) -> DataFrame:
    """Build the index, adding the token count of all preceding shards to each in-shard token offset."""
    sizes = frames.groupBy("part").agg(*alias_columns(size="sum(n_tokens)"))
    offsets = materialize(
        with_running_totals(
            sizes, [], by_id("part"), sums={"earlier": "size"}, before=True
        )
    )
    return (
        join_lookup(frames, offsets, ["part"])
        .selectExpr(
            "doc_id",
            "earlier + before AS start",
            "n_tokens",
            "shard",
            "offset",
            "length",
        )
        .sortWithinPartitions("start")
    )


class TokenStore:
    """Reader for a complete token store. Validates the dictionary against the manifest checksum on open."""

    def __init__(self, folder: str):
        self.folder = folder
        self.manifest = json.loads(_read_file(folder, "manifest.json"))
        self._id_type = np.dtype(self.manifest["id_type"])
        self._dictionary = _read_file(folder, "dictionary.zstd")
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"The dictionary in {folder} is not the one that the store was written with."
            )

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index, which has one row per document with the location of its frame."""
        return spark.read.parquet(f"{self.folder}/index")

    def read(
        self, spark: SparkSession, where: str = "true", packed: bool = False
    ) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for the documents whose index rows match ``where``.

        ``ids`` is an array, or binary little-endian uint32 values if ``packed`` is true.
        """
        distribute_library(spark)
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        # Repartition because the index is far smaller than the data, so it has too few input splits.
        return (
            self.index(spark)
            .where(where)
            .repartitionByRange(max(1, self.manifest["shards"]), "start")
            .sortWithinPartitions("start")
            .mapInArrow(lambda batches: self._with_ids(batches, packed), schema)
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first match for ``doc_id``, reading only its frame, without Spark."""
        file_system, root = _resolve_filesystem(self.folder)
        filters = [("doc_id", "=", doc_id)]
        entries = parquet.read_table(
            f"{root}/index", filesystem=file_system, filters=filters
        )
        if not entries.num_rows:
            raise KeyError(doc_id)
        return np.frombuffer(
            self._decompress(entries.sort_by("start").to_pylist()[:1])[0], self._id_type
        )

    def _with_ids(
        self, batches: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        for entries in iter_slices(batches):
            buffers = self._decompress(entries.to_pylist())
            if packed:
                ids = pa.array(
                    [
                        np.frombuffer(buf, self._id_type).astype("<u4").tobytes()
                        for buf in buffers
                    ]
                )
            else:
                ids = unpack_token_ids(buffers, self._id_type)
            yield entries.select(["doc_id", "start"]).append_column("ids", ids)

    def _decompress(self, entries: list[dict]) -> list[bytes]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self._dictionary)
        )
        file_system, root = _resolve_filesystem(self.folder)
        buffers = []
        for shard, frames in groupby(entries, itemgetter("shard")):
            with file_system.open_input_file(f"{root}/shards/{shard}") as file:
                for group in _group_contiguous_frames(frames):
                    file.seek(group[0]["offset"])
                    reader = pa.BufferReader(
                        file.read(sum(frame["length"] for frame in group))
                    )
                    buffers += [
                        decompressor.decompress(reader.read(frame["length"]))
                        for frame in group
                    ]
        return buffers


def _group_contiguous_frames(frames: Iterator[dict]) -> list[list[dict]]:
    """Group contiguous frames so that each group can be fetched in a single read."""
    groups, prev_end = [], None
    for frame in frames:
        if frame["offset"] != prev_end:
            groups.append([])
        groups[-1].append(frame)
        prev_end = frame["offset"] + frame["length"]
    return groups


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not URL-encoded, to an Arrow filesystem and path."""
    uri = urlsplit(folder)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.path)
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _read_file(folder: str, name: str) -> bytes:
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{root}/{name}") as file:
        return file.read()


def _write_file(folder: str, name: str, content: bytes) -> None:
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_output_stream(f"{root}/{name}", compression=None) as file:
        file.write(content)
