"""Build training sequences from raw documents: filter by toxicity and quality, deduplicate, mix sources, and pack."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.llm import queries
from eventweir.warehouse.scratch import ScratchSpace

# Each stage takes a SparkSession, the previous stage's output, and the input table directory.
STAGES = [
    ("toxicity", queries.drop_toxic),
    ("quality", queries.drop_low_quality),
    ("near_duplicates", queries.drop_near_duplicates),
    ("mixing", queries.mix_sources),
    ("packing", queries.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks with their token ids.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage,
    so losing an executor only reruns tasks from the current stage.
    """
    scratch = ScratchSpace(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
