"""Find near-duplicate embeddings with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with high cosine similarity lie within some epsilon of each other, as do their
projections. Vectors are sorted by their cell in an epsilon-wide grid over the leading principal
axes. A pair of intervals in that order is pruned if their bounding boxes are more than epsilon
apart, and split otherwise. Spark recurses down to blocks, and ``IntervalJoin`` recurses within them.

Pruning depends on the variance along the leading axes. If the vectors are spread evenly in all
directions, nothing can be pruned and the cost is quadratic in the number of vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.llm.clusters import with_component_ids
from appmarts.llm.corpus import read_table
from appmarts.llm.grid_join import IntervalJoin, epsilon, rescale_vectors
from appmarts.operators.joins import join_null_safe
from appmarts.operators.windows import over_preceding
from appmarts.scratch import materialize_to_table

# Tuning parameters: they affect performance but not results.
GRID_AXES = 12
AXIS_COMPONENTS = 1024
FAN_OUT = 16


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, block_size: int = 4096
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``.
    ``component_id`` is the minimum ``vec_id`` in the connected component, and ``kept`` marks rows
    with that ID. Vectors that are null, empty or zero, or contain a null or non-finite value, are
    never linked; nor are vectors of different lengths. Duplicate rows count as separate vectors. A
    component's ID is null only if all its IDs are null. Other columns are ignored.
    """
    vectors = embeddings.select(
        "vec_id", _valid_vector_or_null(F.col("embedding")).alias("vector")
    )
    distinct_vectors = (
        vectors.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    ranked_vectors = materialize_to_table(
        _assign_grid_blocks(
            materialize_to_table(distinct_vectors), threshold, block_size
        )
    )
    links = materialize_to_table(
        _find_block_links(
            ranked_vectors,
            _find_candidate_block_pairs(ranked_vectors, threshold),
            threshold,
        )
    )

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(
        ranked_vectors.select("node", "first_id"), links.drop("n_links")
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    linked_vectors = (
        ranked_vectors.join(components, "node")
        .join(degrees, "node", "left")
        .select("vector", "component_id", n_links.alias("n_links"))
        .filter(F.col("n_links") > 0)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_null_safe(vectors, linked_vectors, ["vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_duplicates(
    spark: SparkSession, input_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count, component ID and ``kept`` flag."""
    return cluster_embeddings(read_table(spark, input_dir, "embeddings"), threshold)


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _assign_grid_blocks(
    distinct_vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Add the projected ``position``, and grid-order ``rank`` and ``block`` per vector ``length``."""
    axes, mean = _principal_axes(distinct_vectors)

    def project(vectors: pa.Array) -> pa.Array:
        positions = (_normalize_vectors(vectors, len(mean)) - mean) @ axes
        return pa.ListArray.from_arrays(
            GRID_AXES * np.arange(len(vectors) + 1), positions.ravel()
        )

    cell = F.transform(
        "position", lambda x: F.floor(x / epsilon(threshold)).cast("int")
    )
    projected = distinct_vectors.withColumn(
        "position", F.arrow_udf(project, "array<double>")("vector")
    )
    projected = projected.withColumns({"length": F.size("vector"), "cell": cell})
    ranked = over_preceding(
        projected, ["length"], ["cell", "position"], {"rank": (F.sum, F.lit(1))}
    )
    rank = F.coalesce("rank", F.lit(0))
    return ranked.drop("cell").withColumns(
        {
            "rank": rank,
            "block": F.floor(rank / block_size),
            "node": F.monotonically_increasing_id(),
        }
    )


def _principal_axes(distinct_vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading principal axes (as columns) and the mean of the unit vectors.

    Only the first ``AXIS_COMPONENTS`` dimensions are used, which bounds the size of the covariance
    matrix. The join stays exact for any orthonormal axes.
    """
    max_length = distinct_vectors.agg(F.max(F.size("vector"))).first()[0]
    n_dims = min(max(max_length or 0, GRID_AXES), AXIS_COMPONENTS)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.insert(
                _normalize_vectors(batch["vector"], n_dims), 0, 1, axis=1
            )
            sums += augmented.T @ augmented
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    partial_sums = distinct_vectors.select("vector").mapInArrow(
        sum_moments, "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.ravel()[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    moments /= max(moments[0, 0], 1)
    mean = moments[0, 1:]
    _, axes = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    return axes[:, ::-1][:, :GRID_AXES], mean


def _normalize_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    normalized = np.zeros((len(vectors), n_dims))
    for length in np.unique(lengths):
        rows = rescale_vectors(
            vectors.filter(lengths == length).flatten().to_numpy().reshape(-1, length)
        )
        normalized[lengths == length, :length] = (
            rows[:, :n_dims] / np.linalg.norm(rows, axis=1)[:, None]
        )
    return normalized


def _find_candidate_block_pairs(
    ranked_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` that remain after bounding-box pruning."""

    def compute_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("length", interval.alias("block")).agg(
            F.array(*[F.min(F.col(low_col)[axis]) for axis in range(GRID_AXES)]).alias(
                "low"
            ),
            F.array(*[F.max(F.col(high_col)[axis]) for axis in range(GRID_AXES)]).alias(
                "high"
            ),
        )

    def split_interval(interval_col: str) -> Column:
        first_child = F.col(interval_col) * FAN_OUT
        return F.explode(F.sequence(first_child, first_child + FAN_OUT - 1))

    def compute_gap(axis: int) -> Column:
        signed_gaps = [
            F.col(f"{x}_low")[axis] - F.col(f"{y}_high")[axis] for x, y in ("ab", "ba")
        ]
        return F.greatest(*signed_gaps, F.lit(0))

    block_boxes = materialize_to_table(
        compute_boxes(ranked_vectors, F.col("block"), "position", "position")
    )
    last_block = block_boxes.agg(F.max("block")).first()[0] or 0
    interval_sizes = [1]
    while interval_sizes[-1] * FAN_OUT <= last_block:
        interval_sizes.append(interval_sizes[-1] * FAN_OUT)

    roots = block_boxes.filter(F.col("block") == 0)
    pairs = roots.select("length", F.col("block").alias("a"), F.col("block").alias("b"))
    for interval_size in reversed(interval_sizes):
        level_boxes = compute_boxes(
            block_boxes, F.floor(F.col("block") / interval_size), "low", "high"
        )
        pairs = (
            pairs.withColumn("a", split_interval("a"))
            .join(level_boxes.toDF("length", "a", "a_low", "a_high"), ["length", "a"])
            .withColumn("b", split_interval("b"))
            .filter(F.col("a") <= F.col("b"))
            .join(level_boxes.toDF("length", "b", "b_low", "b_high"), ["length", "b"])
            .filter(
                sum(compute_gap(axis) ** 2 for axis in range(GRID_AXES))
                <= epsilon(threshold) ** 2
            )
            .select("length", "a", "b")
        )
    return pairs


def _find_block_links(
    ranked_vectors: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked vector's link count and union-find root within each block pair."""

    def join_blocks(blocks: pa.Table) -> pa.Table:
        members = blocks["members"].combine_chunks()
        rows = members.flatten()
        vectors, positions = (
            rows.field(name).flatten().to_numpy().reshape(len(rows), -1)
            for name in ("vector", "position")
        )
        join = IntervalJoin(
            vectors, positions, rows.field("copies").to_numpy(), threshold
        )
        join.join(
            range(len(members[0])), range(len(rows) - len(members[-1]), len(rows))
        )
        nodes = rows.field("node").to_numpy()
        links = {
            "node": nodes,
            "target": nodes[join.forest.roots],
            "n_links": join.n_links,
        }
        return pa.table(links).filter(join.n_links > 0)

    member = F.struct("rank", "node", "copies", "vector", "position")
    blocks = ranked_vectors.groupBy("length", "block").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    exploded_pairs = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("a", "b")))
    )
    blocks_by_pair = exploded_pairs.join(blocks, ["length", "block"]).groupBy(
        "length", "a", "b"
    )
    return blocks_by_pair.applyInArrow(
        join_blocks, "node long, target long, n_links long"
    )
