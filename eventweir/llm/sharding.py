"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. Each pass counts their neighbours by shard and, subject to quotas, moves
those that would cut fewer edges in another shard (after Ugander and Backstrom, 2013). Documents without links are
assigned last, to balance the shards.

Quotas and assignment work on hash buckets of documents (the ``lot`` column), so nothing is sorted by shard. A group
of linked documents that is larger than a shard fills one, and its other members remain spread across the rest.
"""

import heapq
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventweir.functions.columns import digest
from eventweir.llm.rows import apply_decisions, row_key, sanitize_text, with_row_index
from eventweir.runtime import create_local_dataframe
from eventweir.warehouse.scratch import ScratchSpace

# Shards are balanced to within about one bucket. Bucket sizes are collected to the driver, so their count is capped.
BUCKETS_PER_SHARD = 4096
MAX_BUCKETS = 1 << 20
# Equal-priority moves between two shards are split into this many buckets, so a quota can accept a subset.
BUCKETS_PER_MOVE = 256
# Stop early after this many passes without reducing the edge cut.
MAX_STALLED_PASSES = 2


def shard_documents(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    max_passes: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``docs`` a zero-based ``shard`` and a zero-based ``slot`` within it, ordered by id.

    ``links`` (``doc_id``, ``linked_id``) are undirected. Duplicate links and those with an unknown or null id are
    ignored. A row's size is its text length in bytes (0 if null) plus one for a separator. Linked documents may
    fill a shard to ``1 + slack`` times the mean size; some slack helps when nearly all documents have links.

    Every input row, including duplicates, is returned once. Linked rows with the same id move together. Existing
    ``shard`` or ``slot`` columns are replaced.
    """
    if not 0 < n_shards <= MAX_BUCKETS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_BUCKETS}")
    scratch = ScratchSpace(docs.sparkSession)
    with ScratchSpace(docs.sparkSession) as temp_scratch:
        row_sizes = docs.select(
            row_key(docs).alias("row_key"), "doc_id", stored_size().alias("size")
        )
        rows, metrics = temp_scratch.keep_measured(
            row_sizes, total=zeroifnull(F.sum("size"))
        )
        nodes, edges = _build_graph(rows, links, temp_scratch)
        initial_labels = _assign_shards(
            nodes, xxhash64(lit(seed), "doc_id"), [0] * n_shards
        )
        propagation = _LabelPropagation(
            edges,
            n_shards,
            (1 + slack) * metrics["total"] / n_shards,
            seed,
            temp_scratch,
        )
        labels = propagation.settle(temp_scratch.keep(initial_labels), max_passes)

        labelled = temp_scratch.keep(
            rows.join(labels.select("doc_id", "shard"), "doc_id", "left").drop("doc_id")
        )
        unlinked = labelled.filter(col("shard").isNull()).drop("shard")
        unlinked_assignments = _assign_shards(
            unlinked,
            xxhash64(lit(seed), "row_key"),
            _collect_shard_loads(labels, n_shards),
        )
        assignments = (
            labelled.filter(col("shard").isNotNull())
            .unionByName(unlinked_assignments)
            .drop("size")
        )
        return apply_decisions(
            docs, with_row_index(assignments, "slot", ["shard"], ["row_key"], scratch)
        )


def stored_size() -> Column:
    """Return the size in bytes of a row's ``text`` in a shard, including its separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest id with the same text, one link per duplicate. Null text counts as empty."""
    scratch = ScratchSpace(docs.sparkSession)
    rows = scratch.keep(docs.select("doc_id", digest(sanitize_text()).alias("digest")))
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("linked_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_groups = scratch.keep(
        groups.filter(col("linked_id") < col("last_id")).drop("last_id")
    )
    return (
        rows.join(duplicate_groups, "digest")
        .filter(col("doc_id") != col("linked_id"))
        .drop("digest")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_documents`` as a new Parquet table, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _LabelPropagation:
    """Balanced label propagation over nodes (``doc_id``, ``size``, ``degree``) labelled with their ``shard``."""

    edges: DataFrame
    n_shards: int
    capacity: float
    seed: int
    scratch: ScratchSpace

    def settle(self, labels: DataFrame, max_passes: int) -> DataFrame:
        """Run label propagation and return the labels with the smallest edge cut across all passes."""
        best_labels = labels
        best_cut = float("inf")
        best_pass = 0
        for pass_index in itertools.count():
            proposals, metrics = self.scratch.keep_measured(
                self._wishes(labels),
                n_cut=zeroifnull(F.sum("n_cut")),
                n_wishes=count_if(col("gain") > 0),
            )
            if metrics["n_cut"] < best_cut:
                best_labels = labels
                best_cut = metrics["n_cut"]
                best_pass = pass_index
            if not metrics["n_wishes"] or pass_index >= min(
                max_passes, best_pass + MAX_STALLED_PASSES
            ):
                break
            labels = self.scratch.keep(self._move(proposals, pass_index))
        return best_labels

    def _wishes(self, labels: DataFrame) -> DataFrame:
        """Propose moving each node to ``goal``, the other shard with most of its neighbours, and compute the ``gain``.

        ``leader`` is the node's highest-degree neighbour in that shard.
        """
        leader = struct("degree", "doc_id").alias("leader")
        neighbours = labels.select(
            col("doc_id").alias("linked_id"), col("shard").alias("goal"), leader
        )
        votes = self.edges.join(neighbours, "linked_id").groupBy("doc_id", "goal")
        votes = votes.agg(count("*").alias("n_votes"), F.max("leader").alias("leader"))

        is_current_shard = col("goal") == col("shard")
        vote_counts = (votes.join(labels, "doc_id").groupBy(*labels.columns)).agg(
            zeroifnull(F.max(when(is_current_shard, col("n_votes")))).alias(
                "n_at_home"
            ),
            F.max(when(~is_current_shard, struct("n_votes", "leader", "goal"))).alias(
                "best"
            ),
        )
        n_cut = col("degree") - col("n_at_home")
        gain = col("best.n_votes") - col("n_at_home")
        return vote_counts.select(
            *labels.columns,
            "best.goal",
            "best.leader",
            gain.alias("gain"),
            n_cut.alias("n_cut"),
        )

    def _move(self, proposals: DataFrame, pass_index: int) -> DataFrame:
        """Apply one pass of moves and return the updated labels.

        Moving two neighbours at once would only swap their shards. To avoid this, even passes move only nodes that
        rank below their leader by degree, then id, and odd passes move a seeded random half of all nodes.
        """
        node_hash = pmod(
            xxhash64(lit(self.seed), lit(pass_index), "doc_id"), 2 * BUCKETS_PER_MOVE
        )
        is_eligible = (
            node_hash < BUCKETS_PER_MOVE
            if pass_index % 2
            else struct("degree", "doc_id") < col("leader")
        )
        # Prioritise the largest gains, then members of small groups, which can still be fully co-located within a quota.
        priority = struct(
            -floor(log2("gain")),
            floor(log2("leader.degree")),
            node_hash % BUCKETS_PER_MOVE,
        )
        bucket = struct("shard", "goal", priority.alias("order"))
        nodes = proposals.withColumn(
            "lot", when((col("gain") > 0) & is_eligible, bucket)
        )

        requested_moves = (
            nodes.filter(col("lot").isNotNull())
            .groupBy("lot")
            .agg(F.sum("size").alias("size"))
        )
        accepted_moves = self.scratch.keep(
            self._within_quotas(
                requested_moves, _collect_shard_loads(proposals, self.n_shards)
            )
        )
        shard = coalesce("new_shard", "shard").alias("shard")
        return nodes.join(accepted_moves, "lot", "left").select(
            "doc_id", "size", "degree", shard
        )

    def _within_quotas(self, buckets: DataFrame, loads: Sequence[int]) -> DataFrame:
        """Return buckets within quota: the requested reverse flow plus a share of the target shard's free capacity."""
        buckets = buckets.select("*", "lot.shard", "lot.goal")
        requested_bytes = col("wanted")
        free_capacity = create_local_dataframe(
            buckets.sparkSession,
            enumerate(self.capacity - load for load in loads),
            "goal int, room double",
        )
        flows = (
            buckets.groupBy("shard", "goal")
            .agg(F.sum("size").alias("wanted"))
            .join(broadcast(free_capacity), "goal")
        )
        pair_window = Window.partitionBy(sort_array(array("shard", "goal")))
        swapped_bytes = least(
            requested_bytes, F.sum(requested_bytes).over(pair_window) - requested_bytes
        )
        inflow_share = requested_bytes / F.sum(requested_bytes).over(
            Window.partitionBy("goal")
        )
        quotas = flows.select(
            "shard", "goal", (swapped_bytes + inflow_share * col("room")).alias("quota")
        )

        cumulative_size = F.sum("size").over(
            Window.partitionBy("shard", "goal").orderBy("lot")
        )
        candidates = buckets.join(quotas, ["shard", "goal"]).withColumn(
            "so_far", cumulative_size
        )
        return candidates.filter(col("so_far") <= col("quota")).select(
            "lot", col("goal").alias("new_shard")
        )


def _build_graph(
    rows: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (linked ids with ``size`` and ``degree``) and their deduplicated edges in both directions."""
    links = links.select("doc_id", "linked_id")
    ids = rows.select("doc_id")
    valid_links = links.join(ids, "doc_id", "left_semi").join(
        ids.toDF("linked_id"), "linked_id", "left_semi"
    )
    reverse_link = struct(
        col("linked_id").alias("doc_id"), col("doc_id").alias("linked_id")
    )
    symmetric_links = valid_links.select(
        inline(array(struct("doc_id", "linked_id"), reverse_link))
    )
    edges = scratch.keep(
        symmetric_links.filter(col("doc_id") != col("linked_id")).distinct()
    )
    degrees = scratch.keep(edges.groupBy("doc_id").agg(count("*").alias("degree")))
    nodes = (
        rows.join(degrees, "doc_id")
        .groupBy("doc_id", "degree")
        .agg(F.sum("size").alias("size"))
    )
    return scratch.keep(nodes), edges


def _assign_shards(
    rows: DataFrame, row_hash: Column, loads: Sequence[int]
) -> DataFrame:
    """Add ``shard`` by assigning each bucket, largest first, to the least loaded shard, starting from ``loads``."""
    bucketed = rows.withColumn(
        "lot", pmod(row_hash, min(MAX_BUCKETS, BUCKETS_PER_SHARD * len(loads)))
    )
    buckets = bucketed.groupBy("lot").agg(F.sum("size").alias("size")).toArrow()
    shard_heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = []
    for size, bucket in sorted(
        zip(buckets["size"].to_pylist(), buckets["lot"].to_pylist(), strict=True),
        reverse=True,
    ):
        load, shard = shard_heap[0]
        heapq.heapreplace(shard_heap, (load + size, shard))
        assignments.append((bucket, shard))
    return bucketed.join(
        broadcast(
            create_local_dataframe(
                rows.sparkSession, assignments, "lot long, shard int"
            )
        ),
        "lot",
    ).drop("lot")


def _collect_shard_loads(labels: DataFrame, n_shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]
