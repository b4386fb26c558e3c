"""Consume a stream of rejected rows and record the schema changes they require."""

from pyspark.sql import DataFrame

from eventweir.operators.events import parse_events
from eventweir.operators.evolution import first_seen_shapes
from eventweir.plans.schema_changes import evolve_catalog
from eventweir.streaming.jobs import Batch, StreamingJob
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.scratch import ScratchSpace


class SchemaEvolutionJob(StreamingJob):
    """Consume rejected messages in ``seq`` order and evolve the dataset's catalog, which is the job's only state.

    A batch that adds no columns writes nothing.
    """

    def __init__(self, dataset: Dataset):
        super().__init__(dataset.folder / "schema_versions_checkpoint")
        self._catalog = dataset.catalog

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df = parse_events(stream, "outline", envelope=(), normalize=False)
        return parsed_df.select("seq", "arrived_at", "table_name", "outline")

    def process(self, batch: Batch) -> None:
        with ScratchSpace(self.spark) as scratch:
            evolve_catalog(
                self._catalog, first_seen_shapes(batch.rows), batch.load_id, scratch
            )
