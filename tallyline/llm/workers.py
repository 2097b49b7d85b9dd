"""Utilities for running this package's Python code on executors with bounded memory."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallyline.sources.folders import create_file
from tallyline.sources.scratch import scratch_folder

SLICE_ROWS = 256

_contexts_with_library = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        folders = [("tallyline", resources.files("tallyline"))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    context.addPyFile(
        create_file(spark, f"{scratch_folder(spark)}.zip", zip_buffer.getvalue())
    )
    _contexts_with_library.add(context)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Distribute the library and broadcast a model whose size is bounded by a vocabulary or parameter."""
    distribute_library(spark)
    return spark.sparkContext.broadcast(model)


def iter_slices(
    batches: Iterable[pa.Array], rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield small slices of Arrow batches to limit the rows held as Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def unpack_token_ids(packed_rows: Sequence[bytes], id_dtype: np.dtype) -> pa.ListArray:
    """Decode each byte string in ``packed_rows`` into an Arrow list of token ids."""
    offsets = np.cumsum([0, *map(len, packed_rows)]) // id_dtype.itemsize
    token_ids = np.frombuffer(b"".join(packed_rows), id_dtype)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), token_ids.astype(np.int32)
    )


class MemoCache(dict):
    """Memoization cache for ``compute`` that is cleared when an insert would exceed ``capacity``.

    A cache hit is a plain dictionary lookup, which matters when it runs for every word in a
    corpus. Results for keys longer than ``longest`` are computed but not cached.
    """

    def __init__(self, compute: Callable, capacity: int = 500_000, longest: int = 48):
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.longest = longest

    def __missing__(self, key):
        result = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = result
        return result
