"""Base class for streaming jobs: reading feeds, checkpointing, and replaying stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlift.plans.study import SearchAdStudy
from basketlift.sources.dataset import Dataset
from basketlift.sources.files import glob_names
from basketlift.sources.schemas import SOURCE_SCHEMAS
from basketlift.sources.scratch import create_temp_dir
from basketlift.sources.tables import Sources
from basketlift.streaming.tables import ChangelogTable

COMPACTION_INTERVAL = 64


@dataclass
class StreamJob(ABC):
    """Incrementally updates one table of `dataset` from Parquet files that land in `<landing>/<feed>`.

    The study supplies the settings and the static `lookups`. The checkpoint is stored in the dataset, so
    a job started on the same dataset resumes where the previous run stopped.
    """

    study: SearchAdStudy
    landing: str
    dataset: Dataset
    files_per_batch: int = 1000
    _is_starting: bool = field(default=True, init=False, repr=False)

    table: ClassVar[str]
    schema: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    lookups: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        # Streaming tables are changelogs that must be merged on read, so don't register them in the catalog.
        self.dataset = Dataset(self.dataset.spark, self.dataset.root)

    @property
    @abstractmethod
    def ledgers(self) -> list[ChangelogTable]:
        """The changelog tables that micro-batches write to, with the result table first."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the changelog tables."""

    def feed(self, name: str) -> DataFrame:
        """Read a feed as a stream with its declared schema."""
        reader = self.dataset.spark.readStream.schema(SOURCE_SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self._folder(name)
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        self.study.sources.check(self.lookups)
        spark = self.dataset.spark
        available_feeds = [
            name
            for name in self.feeds
            if glob_names(spark, f"{self._folder(name)}/[^_.]*", 1)
        ]
        Sources(spark, self.landing, {name: name for name in available_feeds}).check(
            available_feeds
        )
        self._is_starting = True
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.dataset.path(f"{self.table}_checkpoint"))
            .foreachBatch(self._process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def deliver(self, name: str, rows: DataFrame) -> None:
        """Append rows to a feed's landing directory."""
        rows.write.mode("append").parquet(self._folder(name))

    def result(self) -> DataFrame:
        """Return the current snapshot of the job's result table."""
        return self.ledgers[0].read()

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data_dir: str,
        dataset: str | None = None,
        deliveries: int = 3,
    ) -> DataFrame:
        """Backfill a new dataset by streaming the stored feeds in arrival order.

        The job stops after each delivery and resumes from its checkpoint for the next.
        """
        study = SearchAdStudy.open(spark, data_dir)
        job = cls(study, create_temp_dir(spark, "landing"), Dataset.at(spark, dataset))
        if job.dataset.exists(cls.table):
            raise ValueError(
                f"{cls.table} exists already, and a replay would count its rows again"
            )
        for chunks in zip(
            *[
                _split_by_load_date(study.sources[name], deliveries)
                for name in cls.feeds
            ]
        ):
            for name, rows in zip(cls.feeds, chunks):
                job.deliver(name, rows)
            job.catch_up()
        return job.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        for changelog in self.ledgers:
            if self._is_starting and changelog.last_batch() > batch_id:
                raise ValueError(
                    f"{changelog.name} holds batches that the stream's checkpoint does not know"
                )
            if batch_id % COMPACTION_INTERVAL == 0:
                changelog.compact(through=batch_id - 1)
        self._is_starting = False
        self.apply(batch, batch_id)

    def _folder(self, name: str) -> str:
        return f"{self.landing}/{name}"


def _split_by_load_date(feed: DataFrame, num_chunks: int) -> Iterator[DataFrame]:
    """Split a stored feed by `load_date` into chunks of roughly equal size."""
    quantiles = [i / num_chunks for i in range(num_chunks)]
    start_dates = (
        feed.agg(F.percentile_approx("load_date", quantiles)).first()[0]
        or [date.max] * num_chunks
    )
    for start_date in start_dates[1:]:
        yield feed.filter(F.col("load_date") < start_date)
        feed = feed.filter(F.col("load_date") >= start_date)
    yield feed
