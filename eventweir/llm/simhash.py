"""Detect near-duplicate texts by the exact Hamming distance between their SimHash fingerprints.

Distinct fingerprints are grouped into tiles of equal population count. Two tiles are compared exhaustively, using
XOR and bit counts, unless their population counts differ by more than the radius, which rules out any match.

On its own, this is quadratic in the corpus size. Tiles are therefore built within groups of fingerprints that agree on
a few bits, with enough different bit masks that any two within the radius share a group. The number of bits grows
with the corpus, which keeps the group size constant without affecting the results.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventweir.functions.columns import ColumnOrName
from eventweir.llm.batches import iter_values
from eventweir.llm.components import UnionFind, with_component_min
from eventweir.llm.rows import apply_decisions, row_key, sanitize_text
from eventweir.operators.partitioning import repartition_if_small
from eventweir.warehouse.scratch import ScratchSpace

BITS = 64
HASH_SEED = 42
# Chunk sizes for hashing shingles and comparing fingerprint pairs.
SHINGLES_PER_CHUNK = 1 << 15
PAIRS_PER_CHUNK = 1 << 16


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: the bitwise majority of its word shingles' XXH64 hashes, with ties as 0.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` words
    is a single shingle. A null text or one without words has the fingerprint 0.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in iter_values(texts)],
            pa.int64(),
        )

    return arrow_udf(fingerprint_texts, "long")(sanitize_text(text).cast("binary"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Find connected components of documents whose fingerprints differ in at most ``radius`` bits.

    Returns each row's ``doc_id``, ``fingerprint`` and ``component_id``: the lowest id in its component, which is
    null only if all ids in the component are null. Texts without words are duplicates of each other.
    """
    rows, groups = _group_near_duplicates(docs, shingle_words, radius)
    return rows.join(groups, "fingerprint").select(
        "row_key.doc_id",
        "fingerprint",
        col("survivor.row_key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``near_duplicates`` group, with all its columns."""
    _, groups = _group_near_duplicates(docs, shingle_words, radius)
    return apply_decisions(
        docs, groups.filter(col("first") == col("survivor")).select("survivor.row_key")
    )


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int,
    scratch: ScratchSpace,
    group_size: int = 1 << 15,
    tile_size: int = 1 << 12,
) -> DataFrame:
    """Return edges (``node``, ``other``) that give the same connected components as all pairs within ``radius``.

    ``fingerprints`` has distinct values in ``node``. ``group_size`` and ``tile_size`` are target fingerprint counts.
    A larger group, such as one skewed by near duplicates, has more tiles, and each tile pair is a separate unit of work.
    """
    masks = np.array(
        group_masks(fingerprints.count() / group_size, radius), np.uint64
    ).view(np.int64)
    masked = fingerprints.select("node", explode(lit(masks)).alias("mask"))
    group_key = struct("mask", col("node").bitwiseAND(col("mask")).alias("bits"))
    members = masked.select(
        "node", group_key.alias("group"), bit_count("node").alias("ones")
    )

    tile_counts = scratch.keep(
        members.groupBy("group", "ones").agg(
            ceil(count("*") / tile_size).alias("n_tiles")
        )
    )
    tile_assignments = members.join(tile_counts, ["group", "ones"]).withColumn(
        "tile", pmod(xxhash64("node"), "n_tiles")
    )
    tiles = scratch.keep(
        tile_assignments.groupBy("group", "ones", "tile").agg(
            collect_list("node").alias("nodes")
        )
    )

    # Pair each tile with itself, later tiles of the same popcount, and all tiles with a popcount up to ``radius`` higher.
    left_tiles = tiles.toDF("group", "own_ones", "own_tile", "visitors")
    within_radius = left_tiles.withColumn(
        "ones", explode(sequence("own_ones", col("own_ones") + radius))
    )
    first_tile = when(col("ones") == col("own_ones"), col("own_tile")).otherwise(0)
    right_tile = explode(sequence(first_tile, col("n_tiles") - 1))
    candidates = within_radius.join(tile_counts, ["group", "ones"]).withColumn(
        "tile", right_tile
    )
    pairs = candidates.repartition("group", "ones", "tile").join(
        tiles, ["group", "ones", "tile"]
    )

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["visitors"], batch["nodes"], strict=True):
                links = _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if links.num_rows:
                    yield links

    return pairs.select("visitors", "nodes").mapInArrow(
        compare_pairs, "node long, other long"
    )


def group_masks(n_groups: float, radius: int) -> list[int]:
    """Return bit masks that each yield about ``n_groups`` groups. Any ``radius`` bit flips leave one mask unaffected.

    The flipped bits fall into at most ``radius`` blocks, so each combination of all but ``radius`` blocks is a mask.
    A small corpus gets the fewest groups that still save comparisons. If the radius is too large for any grouping
    to help, the only mask is 0, which yields a single group.
    """
    target_bits = math.ceil(math.log2(max(radius + 2, n_groups)))
    best_masks, best_cost = [0], 1.0
    for n_matching in range(1, min(target_bits, BITS - radius) + 1):
        n_blocks = n_matching + radius
        width = min(math.ceil(target_bits / n_matching), BITS // n_blocks)
        cost = math.comb(n_blocks, radius) / 2 ** min(target_bits, width * n_matching)
        if cost < best_cost:
            blocks = [(2**width - 1) << (width * i) for i in range(n_blocks)]
            best_masks = [
                sum(subset) for subset in itertools.combinations(blocks, n_matching)
            ]
            best_cost = cost
    return best_masks


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints, and each fingerprint's ``first`` row and component representative (``survivor``)."""
    scratch = ScratchSpace(docs.sparkSession)
    texts = repartition_if_small(docs).select(row_key(docs).alias("row_key"), "text")
    rows = scratch.keep(
        texts.select("row_key", simhash("text", shingle_words).alias("fingerprint"))
    )
    with ScratchSpace(docs.sparkSession) as temp_scratch:
        first_row = F.min(
            struct(col("row_key.doc_id").isNull().alias("has_no_id"), "row_key")
        ).alias("first")
        nodes = temp_scratch.keep(
            rows.groupBy(col("fingerprint").alias("node")).agg(first_row)
        )
        groups = with_component_min(
            nodes,
            "survivor",
            "first",
            find_hamming_links(nodes, radius, temp_scratch),
            temp_scratch,
        )
        return rows, scratch.keep(groups.withColumnRenamed("node", "fingerprint"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_CHUNK):
        end = min(start + SHINGLES_PER_CHUNK, n_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(words[start + offset : end + offset] for offset in range(width)),
                strict=True
            ),
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, preserving the connectivity of all matches between the two tiles."""
    nodes = np.concatenate([left, right])
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    union_find = UnionFind(len(nodes))
    chunk_size = max(1, PAIRS_PER_CHUNK // len(right))
    for start in range(0, len(left), chunk_size):
        matches = np.flatnonzero(
            np.bitwise_count(left[start : start + chunk_size, None] ^ right) <= radius
        )
        if len(matches):
            union_find.link(
                start + matches // len(right), len(left) + matches % len(right)
            )
    roots = nodes[union_find.roots]
    return pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)
