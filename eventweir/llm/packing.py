"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

A full-length piece becomes its own sequence. Shorter pieces are sorted by length and assigned round-robin to pools,
so every pool has the corpus's length distribution and packs about as tightly as the whole corpus would. Each pool is
packed in one task, using best-fit decreasing and the local search in ``bins``. Packing uses only lengths, not tokens.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from eventweir.llm import bins
from eventweir.llm.rows import sanitize_text, with_row_index
from eventweir.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Tokenizer,
    unflatten_bytes,
    flatten_bytes,
    iter_text_slices,
)
from eventweir.operators.partitioning import repartition_if_small
from eventweir.warehouse.scratch import ScratchSpace


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 1024,
    pool_size: int = 1 << 15,
) -> DataFrame:
    """Bin-pack each document's token ids, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    A longer document is split into full-length pieces, of which only the first may be shorter. Returns one row per
    piece: ``doc_id``, the ``piece`` index, its ``start`` and ``length`` within the document, ``token_ids`` as
    little-endian 32-bit integers, ``sequence_id``, and its ``offset`` in that sequence. Sequences have no gaps.

    A null or empty text yields one piece containing ``end_id``. Duplicate rows are packed once per occurrence, and
    document ids may be null. A task packs at most ``pool_size`` pieces at a time.
    """
    scratch = ScratchSpace(docs.sparkSession, compression="zstd")
    pieces = _tokenize_into_pieces(docs, tokenizer, end_id, capacity).withColumn(
        "piece_id", monotonically_increasing_id()
    )
    is_short = col("length") < capacity
    pieces, metrics = scratch.keep_measured(pieces, n_short=count_if(is_short))

    short_pieces = pieces.filter(is_short)
    n_pools = max(1, math.ceil(metrics["n_short"] / pool_size))
    ranked = with_row_index(
        short_pieces.select("piece_id", "length", "doc_id"),
        "place",
        [],
        ["length", "doc_id"],
        scratch,
    )
    pools = ranked.select(
        "piece_id", "length", "place", (col("place") % n_pools).alias("pool")
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity),
        "piece_id long, sequence_id long, offset long",
    )

    full_pieces = pieces.filter(~is_short).withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0).cast("long")}
    )
    return full_pieces.unionByName(
        short_pieces.join(scratch.keep(assignments), "piece_id")
    ).drop("piece_id")


def build_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into ``token_ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``.

    The offsets mark where a trainer should reset position ids and attention.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))).select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for rows, texts in iter_text_slices(batches):
            yield _split_into_pieces(rows["doc_id"], encode(texts), end_id, capacity)

    texts = repartition_if_small(docs).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.LargeBinaryArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(encoded)
    offsets = offsets // TOKEN_ID_DTYPE.itemsize
    flat_ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1

    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    )
    ends = doc_lengths[doc_indices] - capacity * (
        n_pieces[doc_indices] - 1 - piece_indices
    )
    lengths = np.minimum(ends, capacity)
    token_ids = unflatten_bytes(
        flat_ids,
        np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize,
        encoded.type,
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        token_ids.cast(pa.binary()),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "piece", "start", "length", "token_ids"]
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Assign each piece in a pool a sequence and an offset. A sequence takes the id of its first piece."""
    pool = pool.sort_by("place")
    piece_ids = pool["piece_id"].to_numpy()
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    sequence_ids = np.empty_like(piece_ids)
    offsets = np.empty_like(piece_ids)
    for bin_lengths in bins.improve_packing(
        bins.best_fit_decreasing(lengths, capacity), capacity
    ):
        rows = [rows_by_length[length].pop() for length in bin_lengths]
        sequence_ids[rows], offsets[rows] = (
            piece_ids[rows[0]],
            np.cumsum(bin_lengths) - bin_lengths,
        )
    return pa.table(
        {"piece_id": piece_ids, "sequence_id": sequence_ids, "offset": offsets}
    )
