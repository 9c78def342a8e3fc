"""Near-duplicate detection for embeddings using an inverted multi-index.

Each vector is indexed in its nearest cell (as a ``resident``) and probes enough nearby cells (as a
``visitor``) to reach the target recall. Query and indexed vectors are then compared exactly.
Identical vectors are collapsed into one point, large cells are split into tiles, and each tile
returns link counts and a spanning forest instead of all matching pairs.

Vectors within half the threshold angle of a centroid all match each other. Each large cluster of
near-duplicates gets such a *ball*: its internal links are counted in aggregate, and its members
are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm import multi_index
from shopledger.llm.arrays import lengths_to_offsets, concat_ranges
from shopledger.llm.linking import with_component_id
from shopledger.llm.multi_index import normalize_rows
from shopledger.operators.components import connected_components
from shopledger.session import written

_SAMPLE_ROWS_PER_CODEWORD = 8
_ROUTING_BATCH_ROWS = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.995,
    sample_rows: int = 20_000,
    cell_rows: int = 64,
    tile_rows: int = 1024,
) -> DataFrame:
    """Find near-duplicates among rows of (vec_id, embedding, label).

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same label and dimension and their double-precision
    cosine similarity is at least ``threshold``. There are no false positives. Recall is about
    ``recall`` at the threshold and higher for more similar pairs. ``component_id`` is the smallest
    vec_id in the connected component, and only that vector is marked ``kept``.

    The codebooks are fitted on at most ``sample_rows`` distinct vectors, targeting ``cell_rows``
    vectors per cell; every vector is indexed. Vectors that are null, empty, zero or unlabeled, or
    contain a null or non-finite value, are invalid and have no links. Duplicate ids resolve to the
    greatest valid vector, and rows with a null id are dropped. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError("threshold and recall must lie above 0 and at most at 1")
    is_valid = F.expr("""label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))""")
    scope = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")).alias(
        "scope"
    )
    vectors = written(
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.when(is_valid, F.struct(scope, "embedding"))).alias("point"))
        .withColumn(
            "digest", F.array(F.xxhash64("point"), F.xxhash64(F.lit(1), "point"))
        )
    )
    valid_vectors = vectors.filter("point.scope IS NOT NULL")
    points = written(
        valid_vectors.groupBy("digest", "point.scope", "point.embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    routed_points = _route_to_cells(
        points.drop("digest"), threshold, recall, sample_rows, cell_rows
    )
    matches = written(
        _assign_tiles(routed_points, tile_rows)
        .groupBy("cell", "resident_tile", "visitor_tile")
        .applyInArrow(
            lambda tile: _find_tile_links(tile, threshold),
            "node long, links long, root long",
        )
        .union(_links_within_balls(routed_points))
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_degrees = written(
        points.join(link_counts, "node", "left").selectExpr(
            "digest", "node", "copies - 1 + zeroifnull(links) AS n_links"
        )
    )
    invalid_vectors = vectors.filter("point.scope IS NULL").selectExpr(
        "vec_id", "vec_id", "0L"
    )
    vector_degrees = (
        valid_vectors.join(node_degrees, "digest")
        .select("vec_id", "node", "n_links")
        .union(invalid_vectors)
    )
    components = written(
        connected_components(matches.selectExpr("node AS a", "root AS b"))
    )
    return with_component_id(vector_degrees, components, "vec_id").selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
    )


def _route_to_cells(
    points: DataFrame, threshold: float, recall: float, sample_rows: int, cell_rows: int
) -> DataFrame:
    """Fit the index and add each point's ``ball`` and ``cells`` to probe, primary cell first."""
    num_points, max_dim = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    unrouted_points = points.selectExpr(
        "*", "CAST(NULL AS ARRAY<LONG>) AS cells", "bigint(NULL) AS ball"
    )
    if not num_points:
        return unrouted_points
    padded_dim = max_dim + max_dim % 2
    bucket = F.pmod(F.xxhash64("node"), F.lit(num_points))
    sampled_points = (
        points.filter(bucket < 2 * sample_rows + 64)
        .orderBy(bucket, "node")
        .limit(sample_rows)
    )
    sample = _to_unit_matrix(
        sampled_points.select("embedding").toArrow()["embedding"], padded_dim
    )
    rng = np.random.default_rng(0)
    codebook_size = min(
        math.sqrt(num_points / cell_rows), len(sample) / _SAMPLE_ROWS_PER_CODEWORD
    )
    codebooks = multi_index.fit_codebooks(sample, math.ceil(codebook_size), rng)
    margin = multi_index.calibrate_margin(codebooks, sample, threshold, recall, rng)
    index = codebooks, multi_index.find_dense_centroids(codebooks, sample, threshold)
    broadcast_index = points.sparkSession.sparkContext.broadcast(index)
    ball_threshold = math.sqrt((1 + threshold) / 2) + 1e-9

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, centroids = broadcast_index.value
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_ROWS):
                chunk = batch.slice(start, _ROUTING_BATCH_ROWS)
                unit_vectors = _to_unit_matrix(chunk["embedding"], padded_dim)
                cells, counts = multi_index.find_nearest_cells(
                    codebooks, unit_vectors, margin
                )
                probes = pa.ListArray.from_arrays(lengths_to_offsets(counts), cells)
                cosines = unit_vectors @ centroids.T
                ball_ids = pa.array(
                    cosines.argmax(axis=1), mask=cosines.max(axis=1) < ball_threshold
                )
                yield chunk.append_column("cells", probes).append_column(
                    "ball", ball_ids
                )

    return written(points.mapInArrow(route_batches, unrouted_points.schema))


def _links_within_balls(routed_points: DataFrame) -> DataFrame:
    ball_members = routed_points.filter("ball IS NOT NULL")
    aggregates = F.sum("copies").alias("members"), F.min("node").alias("root")
    ball_stats = written(ball_members.groupBy("ball", "scope").agg(*aggregates))
    return ball_members.join(ball_stats, ["ball", "scope"]).selectExpr(
        "node", "members - copies", "root"
    )


def _assign_tiles(routed_points: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate points so that each (query, indexed) pair in a cell falls in exactly one tile.

    Points in a cell's largest ball are *inner* points and are not compared with each other. Their
    tiles are numbered down from -1, and those of the outer points up from 0.
    """
    probes = routed_points.select("*", F.posexplode("cells").alias("rank", "cell"))
    roles = ("resident", "visitor")
    largest_ball = F.expr(
        "max(struct(visitors, residents, ball)) FILTER (WHERE ball IS NOT NULL)"
    )
    cell_stats = written(
        probes.groupBy("cell", "ball")
        .agg(
            F.count_if(F.col("rank") == 0).alias("residents"),
            F.count("*").alias("visitors"),
        )
        .groupBy("cell")
        .agg(
            *(F.sum(f"{role}s").alias(f"{role}s") for role in roles),
            largest_ball.alias("fullest"),
        )
        .filter("residents > 0 AND visitors > 1")
    )
    is_inner = F.expr("(ball = fullest.ball) IS TRUE")
    assignments = probes.join(cell_stats, "cell")
    for role in roles:
        inner_points = F.zeroifnull(f"fullest.{role}s")
        inner_tiles = F.ceil(inner_points / tile_rows)
        outer_tiles = F.ceil((F.col(f"{role}s") - inner_points) / tile_rows)
        num_tiles = F.greatest(
            F.when(is_inner, inner_tiles).otherwise(outer_tiles), F.lit(1)
        )
        salt = F.pmod(F.xxhash64("node", F.lit(role)), num_tiles)
        own_tile = F.when(is_inner, -1 - salt).otherwise(salt)
        target_tiles = F.array_remove(
            F.sequence(F.when(is_inner, 0).otherwise(-inner_tiles), outer_tiles),
            outer_tiles,
        )
        assignments = assignments.withColumns(
            {f"own_{role}_tile": own_tile, f"{role}_tiles": target_tiles}
        )

    query_tiles_sql = "transform(resident_tiles, x -> array(x, own_visitor_tile))"
    index_tiles_sql = """transform(
        filter(visitor_tiles, x -> rank = 0 AND x != own_visitor_tile),
        x -> array(own_resident_tile, x))"""
    tiles = F.explode(F.expr(f"concat({query_tiles_sql}, {index_tiles_sql})"))
    return assignments.withColumn("tile", tiles).selectExpr(
        *routed_points.columns,
        "cell",
        "tile[0] AS resident_tile",
        "tile[1] AS visitor_tile",
        "rank = 0 AND tile[0] = own_resident_tile AS resides",
        "tile[1] = own_visitor_tile AS visits",
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a tile's linked points with their partial link counts and local component ``root``."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    query_rows, indexed_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("visits", "resides")
    )
    unit_vectors = _to_unit_matrix(tile["embedding"])
    scopes = tile["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    src, dst = np.nonzero(
        unit_vectors[query_rows] @ unit_vectors[indexed_rows].T >= threshold
    )
    src, dst = query_rows[src], indexed_rows[dst]
    # Links within a ball are counted separately. Points outside any ball get a unique ball id.
    ball_ids = tile["ball"].fill_null(-1).to_numpy()
    ball_ids = np.where(ball_ids < 0, -1 - np.arange(len(tile)), ball_ids)
    is_link = (ball_ids[src] != ball_ids[dst]) & (scopes[src] == scopes[dst])
    src, dst = src[is_link], dst[is_link]

    # To avoid double counting, credit dst only if it does not probe the primary cell of src.
    probe_counts = pc.list_value_length(tile["cells"]).to_numpy()
    unique_cells, cells = np.unique(
        pc.list_flatten(tile["cells"]).to_numpy(), return_inverse=True
    )
    probe_keys = (
        np.repeat(np.arange(len(tile)), probe_counts) * len(unique_cells) + cells
    )
    primary_cells = cells[lengths_to_offsets(probe_counts)[:-1]]
    is_one_way = ~np.isin(dst * len(unique_cells) + primary_cells[src], probe_keys)
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst[is_one_way], copies[src[is_one_way]])

    roots = nodes[_find_component_roots(len(tile), src, dst)]
    result = pa.table({"node": nodes, "links": link_counts, "root": roots})
    return result.filter((link_counts > 0) | (roots != nodes))


def _find_component_roots(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex id in each vertex's connected component, given an edge list."""
    roots = np.arange(num_vertices)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _to_unit_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert embeddings to a float64 matrix of unit vectors, zero-padding shorter ones."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dim or lengths.max()))
    flat_indices = concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    matrix.reshape(-1)[flat_indices] = pc.list_flatten(embeddings).to_numpy()
    return normalize_rows(matrix)
