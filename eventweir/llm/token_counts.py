"""Cached token counting, so that each distinct text is encoded once across duplicates and runs."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, struct

from eventweir.functions.columns import digest
from eventweir.llm.rows import sanitize_text
from eventweir.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Tokenizer,
    flatten_bytes,
    iter_text_slices,
)
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.scratch import ScratchSpace

CACHE_SCHEMA = "tokenizer_version string, digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` (cached before this call) for each row.

    The cache is a Parquet table at ``cache_path``, keyed by digests of the tokenizer and of the normalized text.
    Cache misses are deduplicated, encoded and appended atomically. Multiple jobs may share the cache.

    Normalization replaces null text with an empty string (zero tokens), then applies ``normalize``, if given. Both
    counts cover the full normalized text. Duplicate rows and null ids are counted like any other row.
    """
    spark = docs.sparkSession
    scratch = ScratchSpace(spark)
    cache = AppendLog(Folder(spark, cache_path), CACHE_SCHEMA)
    text = sanitize_text(normalize(sanitize_text())) if normalize else sanitize_text()
    texts = docs.select("doc_id", text.alias("text")).withColumn(
        "digest", digest("text")
    )
    doc_digests = scratch.keep(
        texts.select(
            "doc_id", octet_length("text").cast("long").alias("n_bytes"), "digest"
        )
    )

    cached_counts = (
        cache.read()
        .filter(col("tokenizer_version") == tokenizer.version)
        .select("digest", "n_tokens")
    )
    lookups = (
        doc_digests.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(cached_counts, "digest", "left")
    )
    # Deduplicate, since concurrent jobs that miss on the same text each append it to the cache.
    deduplicated = lookups.groupBy("digest", "doc_id").agg(
        F.max("n_tokens").alias("n_tokens")
    )
    is_miss = col("n_tokens").isNull()
    deduplicated, metrics = scratch.keep_measured(
        deduplicated, n_misses=count_if(is_miss)
    )

    counts = deduplicated.filter(~is_miss).select(
        "digest", "n_tokens", lit(True).alias("was_cached")
    )
    if metrics["n_misses"]:
        load_id = uuid4().hex
        # Materialize the misses so that Spark knows their size. If there are few, only their texts are shuffled.
        miss_keys = scratch.keep(
            deduplicated.filter(is_miss).select(
                struct("digest", "doc_id").alias("copy")
            )
        )
        keyed_texts = texts.select(struct("digest", "doc_id").alias("copy"), "text")
        uncached = (
            keyed_texts.join(miss_keys, "copy", "left_semi")
            .dropDuplicates(["copy"])
            .select("copy.digest", "text")
        )
        cache.append(_compute_token_counts(uncached, tokenizer), load_id)
        counts = counts.union(
            cache.read_loads(load_id).select("digest", "n_tokens", lit(False))
        )
    return doc_digests.join(counts, "digest").drop("digest")


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch, batch_texts in iter_text_slices(batches):
            _, offsets = flatten_bytes(encode(batch_texts))
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_tokens": np.diff(offsets) // TOKEN_ID_DTYPE.itemsize,
                }
            )

    counts = texts.mapInArrow(count_batch_tokens, "digest binary, n_tokens long")
    return counts.select(
        lit(tokenizer.version).alias("tokenizer_version"), "digest", "n_tokens"
    )
