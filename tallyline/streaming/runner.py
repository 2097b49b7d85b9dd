"""Source, trigger and checkpoint handling for streaming jobs."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.football.feed import parse_feed_events
from tallyline.sources.files import to_feed_lines, stream_feed_files, stream_feed_socket
from tallyline.sources.folders import create_parquet, exists
from tallyline.sources.scratch import cached
from tallyline.sources.store import KeyedTable, PartitionedTable, Table, preview
from tallyline.sources.tables import SCHEMAS, read_table, stream_table, table_path

# Callback that receives a micro-batch and the commit label (idempotency key) for its writes.
BatchHandler = Callable[[DataFrame, str], None]

INTAKE_INTERVAL = "1 second"
IDS_PER_INTAKE_BATCH = 2**36


@dataclass(frozen=True)
class Stream:
    """Runner for a streaming job, holding its paths and trigger settings.

    ``output`` and ``checkpoint`` must be used as a pair: restarting with both resumes the job.
    With a trigger ``interval`` such as ``"5 seconds"``, the job runs until stopped; otherwise it
    processes the available input and returns. ``lateness`` is the watermark delay, which lets
    windowed jobs evict older windows and drop late records for them. ``socket`` is a host and
    port to read the feed from instead of ``source``. ``echo`` prints the scores or counts
    changed by each batch.

    Feed lines from text files or a socket have no IDs. A separate *intake* query assigns IDs in
    arrival order and stages the lines under the checkpoint directory for the main query to read.
    """

    spark: SparkSession
    source: str
    output: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 1000
    lateness: str | None = None
    socket: tuple[str, int] | None = None
    echo: bool = False
    _raw_feeds: list[DataFrame] = field(default_factory=list, repr=False, compare=False)

    def follow(self, name: str) -> DataFrame:
        """Read input table ``name`` as a streaming DataFrame, to be started with :meth:`run`."""
        if name != "feed_lines" or (
            not self.socket and exists(self.spark, table_path(self.source, name))
        ):
            return stream_table(self.spark, self.source, name, self.files_per_batch)
        if self.socket:
            self._raw_feeds[:] = [stream_feed_socket(self.spark, *self.socket)]
        else:
            self._raw_feeds[:] = [
                stream_feed_files(self.spark, self.source, self.files_per_batch)
            ]
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self._taken_in("*")
        )

    def events(self) -> DataFrame:
        """Return the stream of parsed feed events, with a watermark if ``lateness`` is set."""
        events_df = parse_feed_events(self.follow("feed_lines"))
        return (
            events_df.withWatermark("ts", self.lateness) if self.lateness else events_df
        )

    def static(self, name: str) -> DataFrame:
        """Read input table ``name`` as a static DataFrame."""
        return read_table(self.spark, self.source, name)

    def table(self, name: str, key: Sequence[str], schema=None) -> KeyedTable:
        """Return output table ``name``, with one row per ``key``, for batches to use as a write-only sink."""
        return KeyedTable(self.spark, self.path(name), key, schema)

    def state(
        self, name: str, key: Sequence[str], schema, partition_expr: str
    ) -> PartitionedTable:
        """Return an output table that batches also read as state, a few partitions at a time."""
        return PartitionedTable(
            self.spark, self.path(name), key, schema, partition_expr
        )

    def path(self, name: str) -> str:
        """Return the path of output table ``name``."""
        path = f"{self.output}/{name}"
        # With a new checkpoint, batch IDs would restart at 0 and new batches would be skipped as retries.
        if _batch_label(0) in Table(self.spark, path).labels and not exists(
            self.spark, self.checkpoint
        ):
            raise ValueError(
                f"{path} was written by a stream with another checkpoint folder."
            )
        return path

    def report(self, table: Table, label: str) -> None:
        """Preview the rows a batch wrote to ``table`` if ``echo`` is enabled."""
        if self.echo:
            preview(f"{table.path} {label}", table.written_as(label))

    def run(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` on each micro-batch of ``stream_df``. A retried batch reuses its label."""
        writer = stream_df.writeStream.foreachBatch(
            lambda df, batch_id: handler(df, _batch_label(batch_id))
        )
        with ExitStack() as stack:
            intake_query = (
                self._start_intake(self._raw_feeds.pop()) if self._raw_feeds else None
            )
            if intake_query:
                stack.callback(intake_query.stop)
                if not self.interval:
                    intake_query.awaitTermination()
            triggered_writer = writer.trigger(**self._trigger(self.interval))
            query = triggered_writer.start(
                outputMode="update", checkpointLocation=self.checkpoint
            )
            stack.callback(query.stop)
            while not query.awaitTermination(timeout=1):
                if intake_query and (error := intake_query.exception()):
                    raise error

    def revise(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Like :meth:`run`, but cache and materialize each batch, skipping empty ones.

        Use this when ``handler`` reads its batch multiple times, or not at all on a retry.
        """

        def process_cached_batch(batch_df: DataFrame, label: str) -> None:
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, label)

        self.run(stream_df, process_cached_batch)

    def maintain(
        self, table: KeyedTable, stream_df: DataFrame, then: BatchHandler | None = None
    ) -> None:
        """Keep ``table`` in sync with a stream or streaming aggregate by upserting only changed rows.

        ``then`` receives each batch's changed rows after they are committed, to update downstream tables.
        """

        def upsert_batch(changes_df: DataFrame, label: str) -> None:
            if label in table.labels:
                # A retry has nothing to write, but must still run for Spark to commit its state.
                changes_df.write.save(format="noop", mode="append")
            else:
                table.upsert(changes_df, label)
            self.report(table, label)
            if then:
                then(table.written_as(label), label)

        self.run(stream_df, upsert_batch)

    def keep(
        self, name: str, key: Sequence[str], aggregated_df: DataFrame
    ) -> DataFrame:
        """Materialize a streaming aggregate as output table ``name`` and return the final snapshot."""
        table = self.table(name, key, aggregated_df.schema)
        self.maintain(table, aggregated_df)
        return table.read()

    def _start_intake(self, raw_lines_df: DataFrame) -> StreamingQuery:
        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not exists(self.spark, self._taken_in(batch_id)):
                create_parquet(
                    to_feed_lines(batch_df, f"{batch_id * IDS_PER_INTAKE_BATCH}L"),
                    self._taken_in(batch_id),
                )

        writer = raw_lines_df.writeStream.foreachBatch(stage_batch).trigger(
            **self._trigger(INTAKE_INTERVAL)
        )
        return writer.start(checkpointLocation=f"{self.checkpoint}/intake")

    def _taken_in(self, batch_id: int | str) -> str:
        return f"{self.checkpoint}/feed_lines/{_batch_label(batch_id)}"

    def _trigger(self, interval: str | None) -> dict:
        return {"processingTime": interval} if self.interval else {"availableNow": True}


def _batch_label(batch_id: int | str) -> str:
    return f"batch-{batch_id}"
