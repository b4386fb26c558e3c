"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere.

A cosine similarity threshold is equivalent to a Euclidean radius between unit vectors. Sampled pivots partition each
label's vectors into Voronoi cells. A vector is assigned to the cell of its nearest pivot (its *home* cell) and
*replicated* to cells whose boundary is nearby. A self-join within each cell then finds every matching pair.

Replication grows with the intrinsic dimensionality of the data. Uniformly random directions are the worst case: with
64 dimensions and a thousand cells, a vector is replicated to about twenty cells.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from eventweir.llm.batches import to_matrix
from eventweir.llm.components import UnionFind, with_component_min
from eventweir.warehouse.scratch import ScratchSpace

# Cap on the size of the pivot matrix (32 MB), since it is sent to every task. Past this limit, cells get larger.
MAX_PIVOT_VALUES = 1 << 22
# Maximum number of cosine similarities a task computes at a time.
MAX_CHUNK_VALUES = 1 << 20
# Cell boundaries are padded by this distance, which is far larger than any floating-point rounding error.
ROUNDING_TOLERANCE = 1e-6


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    cell_size: int = 512,
    tile_size: int = 4096,
) -> DataFrame:
    """Match vectors (``vec_id``, ``embedding``, ``label``) with the same label and a cosine of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own).

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label never match, nor
    do vectors of different lengths. Duplicate rows match each other. A row with a null id is matched as usual but
    never kept. ``cell_size`` is the target number of vectors per pivot, and cells larger than ``tile_size`` are
    split across tasks. Neither affects the result.
    """
    scratch = ScratchSpace(vectors.sparkSession)
    keyed = vectors.select(
        "vec_id", "label", "embedding", _content_key().alias("content")
    )
    with ScratchSpace(vectors.sparkSession) as temp_scratch:
        distinct = temp_scratch.keep(_distinct_vectors(keyed))
        tiles = _build_tiles(
            _with_cells(distinct, min_cosine, cell_size, temp_scratch),
            tile_size,
            temp_scratch,
        )
        edges = temp_scratch.keep(_join_tiles(tiles, min_cosine))
        nodes = with_component_min(
            distinct, "component_id", "least_id", edges, temp_scratch
        )
        with_counts = nodes.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        n_links = zeroifnull("n_links") + col("n_copies") - 1
        results = scratch.keep(
            with_counts.select("content", n_links.alias("n_links"), "component_id")
        )

    component_id = coalesce("component_id", "vec_id")
    return keyed.join(results, "content", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.cast("long").alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _content_key() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the vector cannot be compared."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = (
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return when(is_valid, struct(*hashes))


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors and assign each a ``node`` id. Only nodes in the same ``space`` (label, width) can match."""
    space = struct("label", size("embedding").alias("width")).alias("space")
    grouped = vectors.filter(col("content").isNotNull()).groupBy(
        "content", space, "embedding"
    )
    distinct = grouped.agg(
        count("*").alias("n_copies"), F.min("vec_id").alias("least_id")
    )
    return distinct.withColumn("node", monotonically_increasing_id())


def _with_cells(
    distinct: DataFrame, min_cosine: float, cell_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``cells``: each vector's home cell, then its replica cells. A space's pivot count scales with its size."""
    cell_counts = distinct.groupBy("space").agg(
        ceil(count("*") / cell_size).alias("n_cells")
    )
    cell_counts, maxima = scratch.keep_measured(
        cell_counts, n_cells=F.max("n_cells"), width=F.max("space.width")
    )
    width = maxima["width"] or 1
    n_pivots = min(maxima["n_cells"] or 0, max(1, MAX_PIVOT_VALUES // width))
    sample = (
        distinct.orderBy("content")
        .limit(n_pivots)
        .select("embedding")
        .toArrow()["embedding"]
    )
    pivots = np.zeros((n_pivots, width))
    for pivot, vector in zip(pivots, sample, strict=True):
        pivot[: len(vector)] = vector.values
    pivots, radius = (
        _l2_normalize(pivots),
        math.sqrt(max(0.0, 2 - 2 * min_cosine)) + ROUNDING_TOLERANCE,
    )

    def find_cells(vectors: pa.Array, n_cells: pa.Array) -> pa.Array:
        spaces = np.column_stack([pc.list_value_length(vectors), n_cells])
        cells = [None] * len(vectors)
        for space in np.unique(spaces, axis=0):
            members = np.flatnonzero((spaces == space).all(axis=1))
            space_pivots = pivots[: space[1]]
            for chunk in _chunk_rows(members, len(space_pivots)):
                assignments = assign_cells(
                    _l2_normalize(to_matrix(vectors.take(chunk))), space_pivots, radius
                )
                for row, row_cells in zip(chunk, assignments, strict=True):
                    cells[row] = row_cells
        return pa.array(cells, pa.list_(pa.int64()))

    cells = arrow_udf(find_cells, "array<long>")("embedding", "n_cells").alias("cells")
    return scratch.keep(
        distinct.join(cell_counts, "space").select(
            "space", "node", "n_copies", "embedding", cells
        )
    )


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each unit vector's home cell, followed by the cells it is replicated to.

    For any two vectors within ``radius`` of each other, at least one is assigned to the other's home cell.

    Define a vector's excess distance as its distance to the other's pivot minus its distance to its own. By the
    triangle inequality, the two excess distances sum to at most twice the distance between the vectors, so one is
    within the radius. Likewise, their distances to the hyperplane bisecting the two pivots sum to at most the
    distance between the vectors, so one is within half the radius. That vector passes both tests, and the second
    bound is tighter.
    """
    rows = np.arange(len(unit_vectors))
    distances = _cosine_to_euclidean(
        unit_vectors @ pivots[:, : unit_vectors.shape[1]].T
    )
    home_cells = distances.argmin(axis=1)
    home_distances = distances[rows, home_cells]
    is_candidate = distances - home_distances[:, None] <= radius
    is_candidate[rows, home_cells] = False

    replicas, cells = np.nonzero(is_candidate)
    pivot_distances = (
        _cosine_to_euclidean((pivots[home_cells] @ pivots.T)[replicas, cells])
        + ROUNDING_TOLERANCE
    )
    near_boundary = (
        distances[replicas, cells] ** 2 - home_distances[replicas] ** 2
        <= radius * pivot_distances
    )
    replicas = replicas[near_boundary]
    cells = cells[near_boundary]
    offsets = np.searchsorted(replicas, rows)
    return np.split(np.insert(cells, offsets, home_cells), (offsets + rows)[1:])


def _build_tiles(
    assignments: DataFrame, tile_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Split each cell into tiles, hashing home vectors (``is_host``) to a ``row`` and all members to a ``column``."""
    members = assignments.select("*", posexplode("cells").alias("visit", "cell"))
    is_home_cell = col("visit") == 0
    grids = members.groupBy("space", "cell").agg(
        ceil(count_if(is_home_cell) / tile_size).alias("n_rows"),
        count("*").alias("n_members"),
    )
    grids = scratch.keep(grids.filter((col("n_rows") > 0) & (col("n_members") > 1)))

    def make_tile(row: Column, column: Column, is_host: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_host).alias("is_host")
        )

    n_rows = col("n_rows")
    n_columns = ceil(col("n_members") / tile_size)
    node_hash = xxhash64("node")
    member_tiles = transform(
        sequence(lit(0), n_rows - 1),
        lambda row: make_tile(row, pmod(node_hash, n_columns), False),
    )
    query_tiles = transform(
        sequence(lit(0), n_columns - 1),
        lambda column: make_tile(pmod(node_hash, n_rows), column, True),
    )
    tiles = when(is_home_cell, concat(member_tiles, query_tiles)).otherwise(
        member_tiles
    )
    required_cells = (
        when(is_home_cell, col("cells"))
        .otherwise(F.slice("cells", 1, 1))
        .alias("cells")
    )
    return members.join(grids, ["space", "cell"]).select(
        "space", "cell", inline(tiles), "node", "n_copies", "embedding", required_cells
    )


def _join_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Compare each tile's query vectors (``is_host``) with its members.

    Returns each matched ``node`` with its match count ``n_links`` and ``other``, the root of its component in the tile.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes, n_copies, is_host = (
            tile[name].to_numpy() for name in ("node", "n_copies", "is_host")
        )
        unit_vectors = _l2_normalize(to_matrix(tile["embedding"]))
        members = np.flatnonzero(~is_host)
        member_vectors = unit_vectors[members]
        membership = _CellMembership(tile["cells"].combine_chunks(), nodes)
        union_find = UnionFind(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for chunk in _chunk_rows(np.flatnonzero(is_host), len(members)):
            rows, columns = np.nonzero(
                unit_vectors[chunk] @ member_vectors.T >= min_cosine
            )
            queries, neighbours = membership.counted_here(chunk[rows], members[columns])
            np.add.at(n_links, queries, n_copies[neighbours])
            np.add.at(n_links, neighbours, n_copies[queries])
            union_find.link(queries, neighbours)
        return pa.table(
            {"node": nodes, "other": nodes[union_find.roots], "n_links": n_links}
        ).filter(n_links > 0)

    by_tile = tiles.groupBy("space", "cell", "row", "column")
    return by_tile.applyInArrow(join_tile, "node long, other long, n_links long")


class _CellMembership:
    """Cell assignments of a tile's vectors, used to detect pairs that the join produces more than once."""

    def __init__(self, cells: pa.ListArray, nodes: np.ndarray):
        self.nodes = nodes
        self.homes = pc.list_element(cells, 0).to_numpy()
        self.visits = (
            pc.list_parent_indices(cells).to_numpy() << 32 | cells.flatten().to_numpy()
        )

    def counted_here(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pairs. If the query is also in its neighbour's home cell, it must have the smaller node id."""
        is_mutual = np.isin(queries << 32 | self.homes[neighbours], self.visits)
        is_canonical = ~is_mutual | (self.nodes[queries] < self.nodes[neighbours])
        return queries[is_canonical], neighbours[is_canonical]


def _chunk_rows(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    chunk_size = max(1, MAX_CHUNK_VALUES // max(1, n_columns))
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when the values are squared.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))
