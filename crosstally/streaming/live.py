"""Exactly-once micro-batch sink backed by plain Parquet."""

from ast import literal_eval
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from crosstally.operators.blocks import distinct_records
from crosstally.sources.files import Location
from crosstally.sources.publish import Publication, PublicationSeries
from crosstally.sources.scratch import temporary_scratch

# Each compaction tier merges this many folders into one. Top-tier folders are never rewritten.
MERGE_EVERY = 16
_TIERS = 2

_BATCH = "_batch"


class IncrementalTable:
    """A table stored as one publication per numbered batch, each holding only its changes.

    With ``keys``, rows are upserted; otherwise they are appended. Batches are compacted in tiers,
    so a row is written at most three times regardless of how long the stream runs.

    Superseded folders are deleted at the next compaction, giving active readers time to finish.
    Only folders written by this run are deleted; ``superseded`` lists what else can be expired.
    """

    def __init__(self, folder: Location, schema: StructType, keys: Sequence[str] = ()):
        self._parts = PublicationSeries(folder, "batch")
        self._columns = schema.names
        self._stored = StructType([*schema, StructField(_BATCH, LongType())])
        self._keys = keys
        self._written: dict[str, Publication] = {}

    def write(self, batch_number: int, rows: DataFrame) -> bool:
        """Publish a batch idempotently. Return False if an earlier attempt already published it."""
        is_new = not any(
            batch_number in _parse_batch_range(label) for label in self._parts.labels()
        )
        if is_new:
            self._publish(
                str(batch_number),
                rows.selectExpr(*self._columns, f"{batch_number}L AS {_BATCH}"),
            )
        compaction_sizes = [
            MERGE_EVERY**tier
            for tier in range(1, _TIERS + 1)
            if batch_number % MERGE_EVERY**tier == 0
        ]
        if batch_number and compaction_sizes:
            self._merge(range(batch_number - max(compaction_sizes), batch_number))
        return is_new

    def changes(self, batch_number: int) -> DataFrame:
        """Return the rows written by the given batch, which should be the latest one."""
        return self._parts.read("rows", self._stored, [batch_number]).drop(_BATCH)

    def is_new(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self._parts.labels()

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return a snapshot of the table as of the batches published so far.

        ``predicate`` is pushed down to the file scan so that old files can be skipped. If it
        matches a row, it must therefore also match every later version of that row.
        """
        return self._merged(self._current(), predicate).select(*self._columns)

    def superseded(self) -> list[str]:
        """Return the labels of folders that have been compacted into another folder."""
        return sorted(set(self._parts.labels()) - set(self._current()))

    def _current(self) -> list[str]:
        ranges = {label: _parse_batch_range(label) for label in self._parts.labels()}
        active_labels, next_batch = [], 0
        for label in sorted(
            ranges, key=lambda label: (ranges[label].start, -ranges[label].stop)
        ):
            if ranges[label].start >= next_batch:
                active_labels.append(label)
                next_batch = ranges[label].stop
        return active_labels

    def _merge(self, batches: range) -> None:
        source_labels = [
            label
            for label in self._current()
            if _parse_batch_range(label).start in batches
        ]
        if len(source_labels) < 2:
            return
        for label in self._written.keys() & self.superseded():
            self._written.pop(label).withdraw()
        # Sort by batch number so that scans can still skip old rows after compaction.
        compacted_df = self._merged(source_labels).sortWithinPartitions(_BATCH)
        self._publish(f"{batches[0]}-{batches[-1]}", compacted_df)

    def _publish(self, label: str, rows: DataFrame) -> None:
        self._written[label] = self._parts.part(label).ensure(rows=rows)

    def _merged(
        self, labels: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        rows = self._parts.read("rows", self._stored, labels)
        if predicate is not None:
            rows = rows.filter(predicate)
        if self._keys and len(labels) > 1:
            values = struct(
                *(name for name in self._stored.names if name not in self._keys)
            )
            latest = rows.groupBy(*self._keys).agg(
                max_by(values, _BATCH).alias("latest")
            )
            rows = latest.select(*self._keys, "latest.*")
        return rows


def _parse_batch_range(label: str) -> range:
    """Parse a folder label such as '7' or '0-15' into a range of batch numbers."""
    first, _, last = label.partition("-")
    return range(int(first), int(last or first) + 1)


def create_result_table(
    folder: Location,
    schema: StructType,
    keys: Sequence[str] = (),
    shown: str = "true",
    **settings,
) -> IncrementalTable:
    """Create a stream's result table and store the metadata that ``live_table`` needs to read it.

    Readers see only rows matching the SQL predicate ``shown``, without the underscore-prefixed
    columns. A stream can't be resumed with different ``settings``.
    """
    metadata = {
        "schema": schema.toDDL(),
        "keys": list(keys),
        "shown": shown,
        **settings,
    }
    Publication(folder, "layout", metadata).ensure()
    return IncrementalTable(folder / "table", schema, keys)


def live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current result from a stream's output folder, whether or not it is running."""
    folder = Location(spark, data_dir)
    metadata = literal_eval(Publication(folder, "layout").stored_recipe())
    table = IncrementalTable(
        folder / "table", StructType.fromDDL(metadata["schema"]), metadata["keys"]
    )
    rows = table.read().filter(metadata["shown"])
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


def run_stream(
    stream: DataFrame,
    folder: Location,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``handler``, numbering batches from 1.

    After a restart, the last batch may be replayed with the same number and rows. Each batch's
    scratch space is freed when the batch ends.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            handler(rows, batch_id + 1)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder.path}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, emitting each record in the first micro-batch that contains it.

    The state store holds only record ids. Tasks deduplicate locally before the shuffle, so that a
    frequently redelivered record doesn't cause partition skew.
    """
    return stream.mapInArrow(distinct_records, stream.schema).dropDuplicates(
        ["record_id"]
    )


def compute_lookback_cutoff(
    rows: DataFrame, time_column: str, seconds: int = 0
) -> Column:
    """Return the earliest ``time_column`` minus ``seconds``, as a literal for filter pushdown."""
    cutoff_expr = (
        f"CAST(min({time_column}) AS TIMESTAMP_NTZ) - INTERVAL {seconds} SECONDS"
    )
    return lit(rows.selectExpr(f"string({cutoff_expr})").first()[0]).cast(
        "timestamp_ntz"
    )


def upsert_stream(
    stream: DataFrame, folder: Location, keys: Sequence[str], every: str | None
) -> DataFrame:
    """Upsert a stateful stream into an ``IncrementalTable`` and return the table's contents."""
    table = create_result_table(folder, stream.schema, keys)

    def write_batch(rows: DataFrame, batch_number: int) -> None:
        if not table.write(batch_number, rows):
            # Spark only commits the state of a replayed batch if all of its rows are consumed.
            rows.write.format("noop").mode("append").save()

    run_stream(stream, folder, write_batch, every)
    return table.read()
