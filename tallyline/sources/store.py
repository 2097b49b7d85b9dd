"""File-based table storage with atomic, idempotent and immutable commits.

Each write goes to a new directory and is committed once its marker appears in ``_commits``, so
readers never see a partial write. A write may have a *label*, such as a batch ID, that acts as an
idempotency key: repeating a label is a no-op, so batches and deliveries are safe to retry. Writes
store only changed rows, which are merged on read. Nothing is ever deleted: :meth:`Table.superseded`
lists what a retention policy may remove. Each table supports one writing job at a time.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.functions.columns import alias_columns
from tallyline.operators.keyed import last_per_key, join_lookup
from tallyline.sources.folders import create_file, exists, list_names, move, read_file

# A partition's layers are merged once their number exceeds this threshold.
MAX_LAYERS = 8
PART_SECONDS = 600

_PART = "_part"
_PART_FOLDER = f"by_{_PART}="
_PART_INDEX = "_parts.json"
_LEFT_OUT = "_left_out/rows"
_BOOKKEEPING = (_PART, "_present", "_commit")


class Commit(NamedTuple):
    """Metadata for a completed write, fully encoded in the name of its marker file."""

    number: str
    attempt: str
    action: str
    label: str
    file_format: str
    key: list[str]

    @classmethod
    def from_marker(cls, marker: str) -> "Commit":
        """Parse a commit from its :attr:`marker` file name."""
        number, attempt, action, label, file_format, *key = marker.split(".")
        return cls(number, attempt, action, label, file_format, key)

    @property
    def marker(self) -> str:
        """The name of this commit's marker file in ``_commits``."""
        return ".".join([*self[:-1], *self.key])


class Layer(NamedTuple):
    """The data paths for one partition within the commit stored in ``folder``."""

    folder: str
    paths: list[str]


class Table:
    """Base table that reads any table type and supports full overwrites.

    ``schema`` is needed only to read a table that may not have been written yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.partition_by = partition_by
        commits = map(Commit.from_marker, list_names(spark, f"{path}/_commits"))
        self._commits = sorted(
            commits, key=lambda commit: (commit.number, commit.action == "compact")
        )
        self.key = self._commits[-1].key if self._commits else []

    @property
    def labels(self) -> list[str]:
        """The labels of all commits except compactions and layer merges, oldest first."""
        return [
            commit.label
            for commit in self._commits
            if commit.action not in ("compact", "merge")
        ]

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write("replace", rows, label)

    def compact(self) -> None:
        """Compact the table into a single commit to avoid merging on read.

        The compaction reuses the number of the last commit it covers, so the job that owns the
        table can keep writing concurrently.
        """
        if len(self._live()) > 1 and self.folders():
            self._write("compact", self._content().drop("_commit"), None)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._content().drop(*_BOOKKEEPING)

    def written_as(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with ``label``."""
        df = self._load(
            [self._folder(commit) for commit in self._commits if commit.label == label]
        )
        return (df.filter("_present") if _PART in self.key else df).drop(*_BOOKKEEPING)

    def folders(self) -> list[str]:
        """Return the commit directories that make up the current snapshot."""
        if _PART in self.key:
            return sorted(
                {layer.folder for layers in self._layers.values() for layer in layers}
            )
        return [self._folder(commit) for commit in self._live()]

    def superseded(self) -> list[str]:
        """Return the obsolete commit directories, which newly started readers and jobs don't need."""
        return [self._folder(commit) for commit in self._commits[: -len(self._live())]]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.number}-{commit.attempt}"

    def _live(self) -> list[Commit]:
        snapshot_indices = (
            i
            for i, commit in enumerate(self._commits)
            if commit.action in ("replace", "compact")
        )
        return self._commits[max(snapshot_indices, default=0) :]

    def _write(
        self,
        action: str,
        rows: DataFrame,
        label: str | None,
        group_keys_df: DataFrame | None = None,
        unless: str | None = None,
    ) -> Commit | None:
        if label in self.labels:
            return None
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label holds only letters, digits, _ and -, not {label!r}."
            )
        number = (
            int(self._commits[-1].number) + (action != "compact")
            if self._commits
            else 0
        )
        attempt = uuid.uuid4().hex[:12]
        commit = Commit(
            f"{number:012d}",
            attempt,
            action,
            label or attempt,
            self.file_format,
            list(self.key),
        )
        commit_dir = self._folder(commit)
        # Partition by copies of the columns so that the originals stay in the data files.
        partition_aliases = {f"by_{name}": name for name in self.partition_by}
        commit_cols = alias_columns(_commit=f"{number}L") if self.key else []
        output_df = rows.select("*", *commit_cols, *alias_columns(**partition_aliases))
        if self.file_format == "text":
            output_df = output_df.drop(*self.partition_by)
        if _PART in self.key:
            self._save_parts(output_df, commit_dir)
        elif unless:
            self._save_apart(output_df, commit_dir, unless)
            rows = rows.drop(unless)
        else:
            output_df.write.save(
                commit_dir, self.file_format, partitionBy=list(partition_aliases)
            )
        if _PART in self.key and not self._commits:
            # An empty partitioned write creates no layer to infer the schema from, so save it separately.
            output_df.limit(0).write.parquet(f"{self.path}/_columns/{attempt}")
        if group_keys_df is not None:
            group_keys_df.select("*", *commit_cols).write.parquet(
                f"{commit_dir}/_replaced/groups"
            )
        create_file(self.spark, f"{self.path}/_commits/{commit.marker}")
        self._commits.append(commit)
        self.schema = self.schema or rows.drop(*_BOOKKEEPING).schema
        return commit

    def _save_parts(self, rows: DataFrame, commit_dir: str) -> None:
        """Write data files sorted by partition, plus an index of the partitions in each file.

        Small partitions share a file and large ones are split, so the file count scales with
        data volume rather than with the number of partitions or upstream tasks.
        """
        # Streaming sessions disable adaptive query execution; the union runs in the table's session instead.
        rebound_df = self.spark.createDataFrame([], rows.schema).limit(0).union(rows)
        rebound_df.hint("rebalance", _PART).sortWithinPartitions(_PART).write.parquet(
            commit_dir
        )
        written_df = self.spark.read.schema(f"{_PART} bigint").parquet(commit_dir)
        part_expr = f"coalesce({_PART}, raise_error('The part of a stored row must not be null.'))"
        index_df = written_df.groupBy("_metadata.file_name").agg(
            *alias_columns(parts=f"collect_set({part_expr})")
        )
        create_file(
            self.spark,
            f"{commit_dir}/{_PART_INDEX}",
            json.dumps(dict(index_df.collect())).encode(),
        )

    def _save_apart(self, rows: DataFrame, commit_dir: str, unless: str) -> None:
        """Write all rows in one pass, then move those flagged by ``unless`` to a hidden directory."""
        rows.write.parquet(commit_dir, partitionBy=unless)
        included_path = f"{commit_dir}/{unless}=false"
        excluded_path = f"{commit_dir}/{unless}=true"
        for path in (included_path, excluded_path):
            # Spark writes no file for an empty partition, so add one to preserve the schema.
            if not exists(self.spark, path):
                rows.drop(unless).limit(0).write.parquet(path)
        move(self.spark, excluded_path, f"{commit_dir}/{_LEFT_OUT}")

    def _load(self, paths: list[str]) -> DataFrame:
        """Load the rows at ``paths``. In keyed tables, ``_commit`` identifies each row's commit."""
        schema = self.schema
        if schema and self.key:
            schema = StructType(list(schema)).add("_commit", "long")
        if schema and _PART in self.key:
            schema = schema.add(_PART, "long").add("_present", "boolean")
        if paths:
            file_format = self._commits[-1].file_format
            return self.spark.read.load(
                paths, file_format, schema, recursiveFileLookup=True
            )
        if schema is None and _PART in self.key:
            return self.spark.read.parquet(
                f"{self.path}/_columns/{self._commits[0].attempt}"
            )
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return self.spark.createDataFrame([], schema).limit(0)

    def _content(self) -> DataFrame:
        if _PART in self.key:
            return self._present_in(self._layers)
        live_commits = self._live()
        commit_dirs = self.folders()
        merge_strategies = {
            "append": self._load,
            "upsert": self._merge_rows,
            "regroup": self._merge_groups,
        }
        return (
            merge_strategies[live_commits[-1].action]
            if len(live_commits) > 1
            else self._load
        )(commit_dirs)

    def _merge_rows(self, commit_dirs: list[str]) -> DataFrame:
        base_df = self._load(commit_dirs[:1])
        changes_df = self._load(commit_dirs[1:])
        unchanged_df = join_lookup(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        if len(commit_dirs) > 2:
            changes_df = last_per_key(changes_df, self.key, ["_commit"])
        return unchanged_df.unionByName(changes_df)

    def _merge_groups(self, commit_dirs: list[str]) -> DataFrame:
        replaced_df = (
            self.spark.read.parquet(
                *(f"{commit_dir}/_replaced/groups" for commit_dir in commit_dirs[1:])
            )
            .groupBy(*self.key)
            .agg(*alias_columns(_replaced_by="max(_commit)"))
        )
        joined_df = join_lookup(self._load(commit_dirs), replaced_df, self.key)
        return joined_df.filter("_commit >= coalesce(_replaced_by, 0)").drop(
            "_replaced_by"
        )

    @cached_property
    def _layers(self) -> dict[int, list[Layer]]:
        """The layers in the current snapshot of a partitioned table, by partition."""
        layers = defaultdict(list)
        for commit in self._live():
            self._stack(layers, commit)
        return layers

    def _stack(self, layers: dict[int, list[Layer]], commit: Commit) -> None:
        commit_dir = self._folder(commit)
        paths_by_part = defaultdict(list)
        for name, parts in self._index(commit_dir).items():
            for part in parts:
                paths_by_part[part].append(f"{commit_dir}/{name}")
        for part, paths in paths_by_part.items():
            if commit.action == "merge":
                layers[part].clear()
            layers[part].append(Layer(commit_dir, paths))

    def _index(self, commit_dir: str) -> dict[str, list[int]]:
        """Map each entry in ``commit_dir`` to its partitions. Legacy commits use a subdirectory per partition."""
        names = list_names(self.spark, commit_dir)
        if _PART_INDEX in names:
            return json.loads(read_file(self.spark, f"{commit_dir}/{_PART_INDEX}"))
        part_dirs = (name for name in names if name.startswith(_PART_FOLDER))
        return {name: [int(name.removeprefix(_PART_FOLDER))] for name in part_dirs}

    def _present_in(
        self, parts: Iterable[int], group_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows in ``parts``, optionally filtered to the keys in ``group_keys_df``."""
        return self._merge_layers(parts, group_keys_df).filter("_present")

    def _merge_layers(
        self, parts: Iterable[int], group_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each row's latest version, keeping tombstones so an emptied partition still has a layer."""
        existing_parts = [part for part in parts if part in self._layers]
        layers = [layer for part in existing_parts for layer in self._layers[part]]
        df = self._load(sorted({path for layer in layers for path in layer.paths}))
        if 0 < len(existing_parts) < len(self._layers):
            df = df.filter(
                f"{_PART} IN ({', '.join(f'{part}L' for part in existing_parts)})"
            )
        if group_keys_df is not None:
            df = join_lookup(df, group_keys_df, group_keys_df.columns, "left_semi")
        # A file read for one partition may contain stale rows from another that has since been merged.
        if len({layer.folder for layer in layers}) > 1:
            df = last_per_key(df, self.key, ["_commit", "_present"]).select(*df.columns)
        return df


class AppendTable(Table):
    """An append-only table."""

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write("append", rows, label)


class KeyedTable(Table):
    """A table with one row per ``key``, updated through upserts."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema=None):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(
        self, rows: DataFrame, label: str | None = None, *, unless: str | None = None
    ) -> None:
        """Upsert ``rows``, which must have unique keys.

        Rows whose boolean column ``unless`` is true are excluded from the table and may have any key.
        The same write saves them for :meth:`left_out`, so ``rows`` is evaluated only once.
        """
        self._write("upsert", rows, label, unless=unless)

    def left_out(self) -> DataFrame:
        """Return the rows excluded by the last commit, which must be an upsert with ``unless``."""
        return self._load([f"{self._folder(self._commits[-1])}/{_LEFT_OUT}"]).drop(
            *_BOOKKEEPING
        )


class PartitionedTable(KeyedTable):
    """A keyed table for frequently read job state, whose read cost doesn't grow with its history.

    ``part`` is an integer expression over the key that groups related rows into logical partitions
    of bounded size. Each write adds a layer to the partitions it affects. Only those partitions are
    merged, and reads scan only the files of the requested partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], schema, part: str
    ):
        super().__init__(spark, path, [_PART, *key], schema)
        self._part = f"bigint({part})"

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Atomically delete the existing rows in ``instead_of`` and upsert ``rows``."""
        layers = self._layers
        changes_df = rows.selectExpr("*", "true AS _present")
        if instead_of is not None:
            changes_df = changes_df.unionByName(
                instead_of.selectExpr("*", "false AS _present")
            )
        if commit := self._write(
            "upsert", changes_df.selectExpr("*", f"{self._part} AS {_PART}"), label
        ):
            self._stack(layers, commit)
        if parts_to_merge := [
            part
            for part, part_layers in layers.items()
            if len(part_layers) > MAX_LAYERS
        ]:
            self._stack(
                layers,
                self._write(
                    "merge", self._merge_layers(parts_to_merge).drop("_commit"), None
                ),
            )

    def sharing(self, incoming_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the current rows that match ``incoming_df`` on partition and the key columns ``by``."""
        group_keys_df = incoming_df.selectExpr(f"{self._part} AS {_PART}", *by)
        parts = (
            [part for (part,) in group_keys_df.select(_PART).distinct().collect()]
            if self._layers
            else []
        )
        return self._present_in(parts, group_keys_df.distinct()).drop(*_BOOKKEEPING)

    def since(self, incoming_df: DataFrame, by: Sequence[str], ts: str) -> DataFrame:
        """Return each ``by`` group's current rows at or after its earliest ``ts`` in ``incoming_df``.

        The table must be partitioned by :func:`time_partition_expr` on ``ts`` or a later timestamp.
        """
        earliest_df = incoming_df.groupBy(*by).agg(
            *alias_columns(_earliest=f"min({ts})")
        )
        min_part = (
            incoming_df.selectExpr(time_partition_expr(f"min({ts})")).first()[0]
            if self._layers
            else None
        )
        parts = (
            []
            if min_part is None
            else [part for part in self._layers if part >= min_part]
        )
        recent_df = join_lookup(self._present_in(parts), earliest_df, by, "inner")
        return recent_df.filter(f"{ts} >= _earliest").drop("_earliest", *_BOOKKEEPING)


class GroupedTable(Table):
    """A table that is overwritten by group, where a group is all rows with the same ``key``."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], schema=None, **layout
    ):
        super().__init__(spark, path, schema, **layout)
        self.key = list(key)

    def replace_groups(
        self, group_keys_df: DataFrame, rows: DataFrame, label: str | None = None
    ) -> None:
        """Atomically delete the existing rows for the keys in ``group_keys_df`` and insert ``rows``."""
        if self._commits:
            self._write(
                "regroup", rows, label, group_keys_df.select(*self.key).distinct()
            )
        else:
            self.replace(rows, label)


def time_partition_expr(ts: str) -> str:
    """Return a :class:`PartitionedTable` partition expression that groups ``ts`` into ten-minute buckets."""
    return f"unix_seconds({ts}) div {PART_SECONDS}"


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the new snapshot."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def quarantine(rows: DataFrame, path: str) -> None:
    """Write rejected input rows to ``path`` and log a warning if there are any."""
    rejected_count = overwrite_table(rows, path).count()
    if rejected_count:
        logging.getLogger(__name__).warning(
            "%d rows were set aside in %s", rejected_count, path
        )


def preview(title: str, rows: DataFrame, with_schema: bool = False) -> None:
    """Print a title, the first rows and optionally the schema to the console."""
    print(title)
    rows.show()
    if with_schema:
        rows.printSchema()
