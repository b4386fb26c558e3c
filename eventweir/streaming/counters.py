"""Count rejected rows per table and hour to identify tables with recurring schema failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventweir.functions.dates import truncate_timestamp
from eventweir.streaming.jobs import Batch, StreamingJob
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder

_COUNTS_SCHEMA = "table_name string, hour_start timestamp_ntz, n_rows bigint"


class TableCounters(StreamingJob):
    """Count rows by ``table_name`` and the hour of ``failed_at``. Rows may arrive in any order.

    The streaming aggregation has no watermark, so late rows are never dropped; the state is one count per
    table and hour. Each batch appends the counts that it updated.
    """

    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder / "checkpoint")
        self._updates = AppendLog(folder / "hourly_counts", _COUNTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_hour = stream.withColumn(
            "hour_start", truncate_timestamp(col("failed_at"), timedelta(hours=1))
        )
        return with_hour.groupBy("table_name", "hour_start").agg(
            count("*").alias("n_rows")
        )

    def process(self, batch: Batch) -> None:
        batch.append_to(self._updates)

    def read(self) -> DataFrame:
        """Return the latest count for each table and hour, with the table's running total through that hour."""
        latest_counts = (
            self._updates.read()
            .groupBy("table_name", "hour_start")
            .agg(F.max("n_rows").alias("n_rows"))
        )
        cumulative_window = Window.partitionBy("table_name").orderBy("hour_start")
        return latest_counts.withColumn(
            "running_total", F.sum("n_rows").over(cumulative_window)
        )
