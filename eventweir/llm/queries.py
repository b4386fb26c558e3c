"""Corpus operators configured with production settings and applied to a directory of stored tables.

Queries take a Spark session and the data directory. Corpus pipeline stages also take the input documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, zeroifnull

from eventweir.llm import (
    embeddings,
    languages,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from eventweir.llm.token_counts import count_tokens
from eventweir.llm.tokenizing import Tokenizer
from eventweir.operators.partitioning import repartition_if_small
from eventweir.warehouse.scratch import ScratchSpace

MIN_COSINE = 0.98
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
MIN_TOXIC_SCORE, MIN_QUALITY_SCORE = 0.5, 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 1024
N_SHARDS = 8

EMBEDDING_COMPONENTS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= {MIN_COSINE}
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its component, and whether it is kept."""
    return embeddings.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the documents."""
    model = languages.train_language_model(read_table(spark, data_dir, "documents"))
    return languages.identify_languages(read_table(spark, data_dir, "pages"), model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_sequences(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out of training."""
    score = _train_toxicity_model(spark, data_dir).score()
    return _predict(
        read_table(spark, data_dir, "documents"),
        score,
        MIN_TOXIC_SCORE,
        _is_held_out("toxic"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = _build_mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out of training."""
    score = _train_quality_model(spark, data_dir).score()
    return _predict(
        read_table(spark, data_dir, "documents"),
        score,
        MIN_QUALITY_SCORE,
        _is_held_out("quality"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. The default cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    cache_path = cache_path or (ScratchSpace(spark).folder / "cache").path
    counts = count_tokens(docs, Tokenizer.read(TOKENIZER_FILE), cache_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash, in hexadecimal, and its near-duplicate group."""
    groups = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and position in byte-balanced shards that co-locate identical texts.

    ``law`` names the sharding guarantee. Assignment depends on the data rather than the id, so ``grown_shard`` is
    null: there is no guarantee of where a document would be assigned with one more shard.
    """
    docs = read_table(spark, data_dir, "documents")
    return sharding.shard_documents(
        docs, sharding.link_exact_duplicates(docs), N_SHARDS
    ).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in ``data_dir``. Null and empty texts are kept."""
    return docs.filter(_train_toxicity_model(spark, data_dir).score() < MIN_TOXIC_SCORE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality rows using a model trained on the labels in ``data_dir``. Null text is scored as empty."""
    return docs.filter(
        _train_quality_model(spark, data_dir).score() >= MIN_QUALITY_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Repeated rows are duplicates, as are all texts without words."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows to meet each source's target, preserving their ids. Rows without words are dropped."""
    return mixing.apply_mix(docs, _build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, as pieces of training sequences. A null or empty text is one end token."""
    pieces = packing.pack_documents(
        docs, Tokenizer.read(TOKENIZER_FILE), END_ID, CONTEXT_TOKENS
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def _train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def _train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.train_quality_model(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )


def _build_mix_plan(docs: DataFrame) -> DataFrame:
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, mixing.word_count(), MIX_SHARE, MAX_REPEATS)


def _is_held_out(label_col: str) -> Column:
    """Return whether a document's label is held out for evaluation. Each classifier has its own holdout set."""
    n_folds, fold = {"toxic": (5, 0), "quality": (4, 2)}[label_col]
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label_col))
        .select("doc_id", col(label_col).alias("label"))
    )


def _predict(
    docs: DataFrame, score: Column, threshold: float, held_out: Column
) -> DataFrame:
    scored = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
