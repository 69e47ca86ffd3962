"""Base classes for streaming jobs with checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.dates import collect_distinct_dates
from adtally.operators.arrivals import get_latest_records
from adtally.operators.conform import conform_to_schema
from adtally.sinks.table import Table, TableSpec
from adtally.workspace import cached


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in ``folder``.

    After a restart, Spark replays the incomplete batch with the same batch ID, so :meth:`apply`
    must be idempotent regardless of where the previous attempt stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Transform the raw source streams into the single stream processed by :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. ``batch_df`` is already cached."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"5 minutes"``. By default, stop once caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.apply(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(*sources).writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, blocking until done."""
        query = self.start(*sources)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class LiveReport(StreamJob):
    """A job that merges each batch into a state table, then recomputes the affected result rows.

    A batch appends one row per affected key to each table, regardless of table size. The result key is a
    subset of the state key, so the contributing state rows can be filtered during the scan.
    """

    STATE: TableSpec
    RESULT: TableSpec

    def __init__(self, spark: SparkSession, folder: str, grain: str = "day"):
        super().__init__(spark, folder)
        self._state = Table(spark, self.folder, self.STATE, grain)
        self._result = Table(spark, self.folder, self.RESULT, grain)
        self._state.create()
        self._result.create()

    def fold(self, df: DataFrame) -> DataFrame:
        """Merge existing and new state rows into one row per key. By default, keep the latest record."""
        return get_latest_records(df, self.STATE.key)

    @abstractmethod
    def summarize(self, state_df: DataFrame) -> DataFrame:
        """Aggregate ``state_df``, which holds all state rows for the affected result keys, into result rows."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch_df, self.STATE.dated_by)
        if not dates:
            return
        existing_df = self._state.read_days(dates, batch_df.select(*self.STATE.key))
        self._state.append(
            self.fold(
                existing_df.union(conform_to_schema(batch_df, self.STATE.schema))
            ),
            batch_id,
            checked=True,
        )
        affected_df = self._state.read_days(dates, batch_df.select(*self.RESULT.key))
        self._result.append(self.summarize(affected_df), batch_id, checked=True)

    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""
        return self._result.read().drop("month_year")
