"""Source for newline-delimited message files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from eventweir.functions import dates


def read_message_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as a message with its ``file_name``, using the file's modification time as the event time.

    Lines are numbered in scan order, so ``seq`` is stable across task retries.
    """
    return spark.read.text(folder).select(
        monotonically_increasing_id().alias("seq"),
        col("value").alias("payload"),
        dates.from_instant("_metadata.file_modification_time").alias("event_time"),
        dates.now().alias("arrived_at"),
        "_metadata.file_name",
    )
