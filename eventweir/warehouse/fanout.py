"""Write one DataFrame to multiple destinations, each with its own schema and failure handling."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, sha2

from eventweir.runtime import run_in_parallel, observe
from eventweir.warehouse.retry import RetryResult, RetryPolicy
from eventweir.warehouse.scratch import ScratchSpace, splittable_writer

WriteFunction = Callable[[str, DataFrame], object]


def get_destination_key(destination: str) -> str:
    """Return a short, path-safe hash of a destination name."""
    return hashlib.sha224(destination.encode()).hexdigest()


class Fanout:
    """Rows staged in scratch space, partitioned by ``destination``. Rows with a null destination are not delivered.

    Each write or retry reads only its own partition, regardless of the number of destinations. Adaptive query
    execution sizes the tasks: small destinations share a task and get one file each, while a skewed one is split into
    contiguous input ranges. ``aggregates`` are observed over all rows during staging and stored in ``measured``.
    """

    def __init__(self, df: DataFrame, scratch: ScratchSpace, **aggregates: Column):
        self._spark = scratch.spark
        self._schema = df.schema
        self._folder = scratch.folder.new("fanout")
        keyed_df = df.hint("rebalance", "destination").withColumn(
            "fanout_key", sha2("destination", 224)
        )
        keyed_df, observation = observe(
            keyed_df, destinations=collect_set("destination"), **aggregates
        )
        splittable_writer(keyed_df).partitionBy("fanout_key").parquet(self._folder.path)
        self.measured = observation.get
        self.destinations: list[str] = sorted(self.measured["destinations"])

    def rows(self, *destinations: str) -> DataFrame:
        """Read the rows for the given destinations, or all rows if none are given."""
        paths = [
            (self._folder / f"fanout_key={get_destination_key(destination)}").path
            for destination in destinations
        ]
        reader = self._spark.read.schema(self._schema)
        return (
            reader.parquet(*paths)
            if paths
            else reader.parquet(self._folder.path).drop("fanout_key")
        )

    def write(
        self, write_fn: WriteFunction, fallback_fn: WriteFunction, retry: RetryPolicy
    ) -> dict[str, RetryResult]:
        """Call ``write_fn`` for every destination, with retries, and ``fallback_fn`` for those where all attempts fail."""

        def write_destination(destination: str) -> RetryResult:
            df = self.rows(destination)
            result = retry.run(
                partial(write_fn, destination, df), f"write {destination}"
            )
            if result.error:
                fallback_fn(destination, df)
            return result

        results = run_in_parallel(
            self._spark,
            [
                partial(write_destination, destination)
                for destination in self.destinations
            ],
        )
        return dict(zip(self.destinations, results, strict=True))
