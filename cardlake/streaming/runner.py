"""Start streaming jobs and replay historical data through them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlake.functions.dates import month_number
from cardlake.incremental.batches import split_evenly
from cardlake.sources import files
from cardlake.workspace import scratch_folder

NUM_DELIVERIES = 3


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query. Poll every `trigger_interval` if set; otherwise process the available files and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def small_state_session(spark: SparkSession, num_partitions: int = 4) -> SparkSession:
    """Create a session with few shuffle partitions, for streams that aggregate to a few thousand rows.

    Spark keeps a state store per shuffle partition, and every store writes files in every batch.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


class Replay:
    """Replay a DataFrame as a stream by staging it as Parquet and moving whole months into the source directory.

    If `arranged` is set, the rows are written without a shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        day: str,
        deliveries: int = NUM_DELIVERIES,
        reader: SparkSession | None = None,
        arranged: bool = False,
    ):
        self.spark = df.sparkSession
        self._folder = files.ManagedFolder(
            self.spark, scratch_folder(self.spark, "replay")
        )
        staging_dir = files.join(self._folder.path, "waiting")
        source_dir = files.join(self._folder.path, "inbox")
        by_month = df.withColumn("month", month_number(day))
        (by_month if arranged else by_month.hint("rebalance", "month")).write.parquet(
            staging_dir, partitionBy="month"
        )
        months = sorted(
            int(entry.name.removeprefix("month="))
            for entry in files.children(self.spark, staging_dir)
        )
        self.pending = split_evenly(months, deliveries)
        files.make_folder(self.spark, source_dir)
        self.stream = (
            (reader or self.spark)
            .readStream.schema(df.schema)
            .parquet(source_dir, recursiveFileLookup=True)
        )

    def deliver(self) -> None:
        """Move the next delivery's files into the stream's source directory."""
        for month in self.pending.pop(0) if self.pending else ():
            self._folder.move(f"waiting/month={month}", f"inbox/{month}")


def run_replay(replays: Sequence[Replay], *writers: DataStreamWriter) -> None:
    """Run the queries over all deliveries, stopping after each one and resuming from their checkpoints."""
    checkpoint_root = scratch_folder(replays[0].spark, "stream")
    while any(replay.pending for replay in replays):
        for replay in replays:
            replay.deliver()
        queries = [
            start(writer, files.join(checkpoint_root, str(index)))
            for index, writer in enumerate(writers)
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
