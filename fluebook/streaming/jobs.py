"""Shared infrastructure for streaming jobs: input directories, checkpointing and replay of stored feeds."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fluebook.errors import InputError
from fluebook.operators.lineage import materialize, resolve_output_dir
from fluebook.plans.updates.feeds import split_into_batches
from fluebook.sources.commits import CommitFolder
from fluebook.sources.files import make_folder
from fluebook.sources.inputs import read_inputs
from fluebook.sources.schemas import SCHEMAS

FILINGS = "report_filings"
UPDATES = "register_updates"

# The column that best approximates arrival time in each feed.
_ARRIVAL_TIME_COLUMNS = {FILINGS: "received_at", UPDATES: "changed_at"}

LANES = 16


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<out_dir>/inbox/<feed>`` into tables in ``out_dir``.

    ``data_dir`` holds the base snapshot that the feeds update. Batch boundaries, arrival order and
    restarts do not affect the result. Where a job keys its state by installation, each installation's filings
    are salted into ``lanes`` buckets, which spreads them over up to that many tasks.
    """

    feeds: tuple[str, ...] = (FILINGS,)

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        files_per_batch: int = 10_000,
        lanes: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = resolve_output_dir(spark, out_dir)
        self._files_per_batch = files_per_batch
        self._wanted_lanes = lanes

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer. The caller sets the checkpoint location and starts the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output tables."""

    def inbox(self, feed: str) -> str:
        """Return the input directory for a feed's files."""
        return f"{self.folder}/inbox/{feed}"

    def read(self, feed: str) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        make_folder(self.spark, self.inbox(feed))
        reader = self.spark.readStream.schema(SCHEMAS[feed]).option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        return reader.parquet(self.inbox(feed))

    def lanes(self) -> int:
        """Return the salt bucket count. The first run saves it beside the checkpoint, as state is keyed by salt."""
        commit_log = CommitFolder(self.spark, f"{self.folder}/lanes")
        if not commit_log.commits():
            commit_log.finish(commit_log.begin(str(self._wanted_lanes or LANES)))
        n_buckets = int(commit_log.commits()[0].label)
        if self._wanted_lanes not in (None, n_buckets):
            raise InputError(
                f"The job in {self.folder} was started with {n_buckets} lanes, not {self._wanted_lanes}"
            )
        return n_buckets

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        The session's shuffle partition count on the first run permanently fixes the number of state partitions.
        """
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def replay(self, n_batches: int = 2) -> DataFrame:
        """Backfill from the feeds stored in ``data_dir`` in chronological batches, resuming the query for each."""
        feed_dfs = dict(
            zip(
                self.feeds,
                read_inputs(self.spark, self.data_dir, *self.feeds),
                strict=True,
            )
        )
        batches = {
            feed: split_into_batches(df, _ARRIVAL_TIME_COLUMNS[feed], n_batches)
            for feed, df in feed_dfs.items()
        }
        for batch_index in range(n_batches):
            for feed in self.feeds:
                batches[feed][batch_index].write.mode("append").parquet(
                    self.inbox(feed)
                )
            self.catch_up()
        return self.result()


def each_batch(
    stream: DataFrame, output_mode: str, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and a batch name that is stable across retries.

    The batch is materialised first, so its state is updated exactly once, whether ``write_batch`` reads it
    several times or skips it as already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(materialize(batch_df), f"batch-{batch_id}")

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
