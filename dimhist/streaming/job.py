"""Base class and shared helpers for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimhist.sources.catalog import Database, Warehouse
from dimhist.sources.files import qualified_path
from dimhist.sources.scratch import tidying_up

log = logging.getLogger(__name__)


def stream_database(spark: SparkSession, folder: str) -> Database:
    """Return the catalog database for the job in ``folder``. Its name is derived from a hash of that path."""
    digest = sha256(qualified_path(spark, folder).encode()).hexdigest()[:12]
    return Warehouse(spark, folder, alias=f"stream_{digest}_").create_database("tables")


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one shared ``folder``.

    To resume a stopped job, create a new instance with the same folder.
    """

    def __init__(self, stream_df: DataFrame, folder: str) -> None:
        self.stream = stream_df
        self.folder = folder
        self.database = stream_database(stream_df.sparkSession, folder)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with a ``DataStreamWriter`` trigger, such as ``processingTime="5 minutes"``."""
        log.info(
            "the tables of %s are in the database %s", self.folder, self.database.name
        )
        writer = self.stream.writeStream.foreachBatch(self._process_tidily).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def drain(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    @tidying_up()
    def _process_tidily(self, batch_df: DataFrame, batch_id: int) -> None:
        self.database.free_storage()
        self.process(batch_df, batch_id)
