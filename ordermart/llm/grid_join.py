"""Near-duplicate embeddings by the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

For unit vectors, a cosine similarity threshold is equivalent to a Euclidean distance epsilon. Vectors are
sorted by their cell in an epsilon-wide grid on the leading principal axes, then self-joined recursively: a
pair of intervals is pruned if their bounding boxes are more than epsilon apart, and split otherwise. Spark
splits intervals down to blocks, and tasks continue the recursion within each remaining block pair.

Projection never increases distances, so pruning loses no matches. Tasks emit link counts and spanning edges
instead of all matching pairs. Pruning effectiveness depends on the variance explained by the leading axes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tasks import map_rows
from ordermart.llm.union_find import union_pairs
from ordermart.operators.components import connected_components
from ordermart.operators.joins import join_matching_nulls
from ordermart.operators.ordered import add_row_numbers
from ordermart.sources.scratch import materialize

_FAN_OUT = 16
_LEAF_ROWS = 256
# Added to epsilon when pruning, so rounding errors can't drop a pair at the threshold.
_TOLERANCE = 1e-7


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    num_axes: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``min_cosine``. ``component_id`` is the smallest ``vec_id`` in the connected
    component, and that row is kept.

    Rows are never linked if the label is null, or if the vector is null, empty, all zeros or has a null or
    non-finite element. Vectors of different dimensions are not linked. Duplicate rows link like any other
    identical vectors. A null id never identifies a component and is never kept. Other columns are ignored,
    and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE

    keyed_vectors = _with_point_key(embeddings)
    by_point = keyed_vectors.filter("point IS NOT NULL").groupBy(
        "point", "space", "vector"
    )
    points = materialize(
        by_point.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "points",
    )
    projected = materialize(
        _project(points, _principal_axes(points, num_axes)), "projected-points"
    )
    cells = projected.withColumn(
        "cell", F.transform("coordinates", lambda value: F.floor(value / epsilon))
    )
    ordered = add_row_numbers(cells, ["space", "cell", "point"], "position", start=0)
    ordered = ordered.withColumn("block", F.expr(f"position div {int(block_rows)}"))

    pairs = _find_candidate_block_pairs(
        ordered, math.ceil(points.count() / block_rows), num_axes, epsilon
    )
    block_links = materialize(
        _compare_blocks(ordered, pairs, min_cosine, epsilon), "vector-links"
    )
    linked = join_matching_nulls(
        keyed_vectors.select("vec_id", "point"),
        _summarise_links(ordered, block_links),
        ["point"],
    )
    component_id = F.coalesce("component_id", "vec_id")
    return linked.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _with_point_key(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and the deduplication key ``point``, which is null for invalid rows."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    space = F.concat(
        F.size(vector).cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    is_valid = (
        space.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    point_key = F.array(*[F.xxhash64(F.lit(seed), space, vector) for seed in range(2)])
    return embeddings.select(
        F.col("vec_id").cast("long"),
        space.alias("space"),
        vector.alias("vector"),
        F.when(is_valid, point_key).alias("point"),
    )


def _l2_normalize(vector: list[float]) -> np.ndarray:
    values = np.array(vector)
    values /= np.abs(values).max()
    return values / math.sqrt(values @ values)


def _principal_axes(points: DataFrame, num_axes: int) -> np.ndarray:
    """Run PCA on the unit vectors of the most common dimension and return the leading axes as matrix columns."""
    most_common = (
        points.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        return np.zeros((1, num_axes))
    dim = most_common["width"]

    def sum_moments(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros((dim + 1, dim))
        while len(
            unit_vectors := np.array(
                [_l2_normalize(vector) for (vector,) in islice(rows, 1024)]
            )
        ):
            total += np.vstack(
                [unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)]
            )
        yield (total.ravel(),)

    partial_sums = map_rows(
        points.select("vector").filter(F.size("vector") == dim),
        sum_moments,
        "sums array<double>",
    )
    moment_sums = (
        partial_sums.select(F.posexplode("sums"))
        .groupBy("pos")
        .sum("col")
        .toArrow()
        .sort_by("pos")
    )
    moments = (
        moment_sums.column(1).to_numpy().reshape(dim + 1, dim) / most_common["count"]
    )
    _, eigenvectors = np.linalg.eigh(moments[:-1] - np.outer(moments[-1], moments[-1]))
    return np.pad(eigenvectors[:, ::-1], [(0, 0), (0, num_axes)])[:, :num_axes]


def _project(points: DataFrame, axes: np.ndarray) -> DataFrame:
    def project_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for point, space, vector, copy_count, first_id in rows:
            unit = _l2_normalize(vector)
            yield point, space, copy_count, first_id, unit.tobytes(), unit[
                : len(axes)
            ] @ axes[: len(unit)]

    schema = "point array<long>, space string, copies long, first_id long, unit binary, coordinates array<double>"
    return map_rows(points, project_rows, schema)


def _find_candidate_block_pairs(
    ordered: DataFrame, num_blocks: int, num_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` that remain after a level-by-level self-join with bounding box pruning."""

    def aggregate_bounds(
        low_col: str, high_col: str, first_col: str, last_col: str
    ) -> list[Column]:
        lows = F.array(*[F.min(F.col(low_col)[axis]) for axis in range(num_axes)])
        highs = F.array(*[F.max(F.col(high_col)[axis]) for axis in range(num_axes)])
        return [
            lows.alias("low"),
            highs.alias("high"),
            F.min(first_col).alias("first"),
            F.max(last_col).alias("last"),
        ]

    gaps = [
        f"greatest(0, box_a.low[{i}] - box_b.high[{i}], box_b.low[{i}] - box_a.high[{i}])"
        for i in range(num_axes)
    ]
    squared_distance = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))
    is_candidate = F.expr("a <= b AND box_a.last >= box_b.first") & (
        squared_distance <= epsilon**2
    )

    boxes = materialize(
        ordered.groupBy("block").agg(
            *aggregate_bounds("coordinates", "coordinates", "space", "space")
        ),
        "boxes",
    )
    pairs = ordered.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    span = 1
    while span < num_blocks:
        span *= _FAN_OUT
    while span > 1:
        span //= _FAN_OUT
        merged = boxes.groupBy(F.expr(f"block div {span}").alias("index")).agg(
            *aggregate_bounds("low", "high", "first", "last")
        )
        for side in "ab":
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            box = F.struct("low", "high", "first", "last").alias(f"box_{side}")
            intervals = merged.select(F.col("index").alias(side), box)
            pairs = join_matching_nulls(
                pairs.withColumn(side, children), intervals, [side], "inner"
            )
        pairs = pairs.filter(is_candidate).select("a", "b").repartition("a", "b")
    return pairs


@dataclass(frozen=True)
class _Interval:
    """Consecutive points in one ``space``, with their task-local row indices, unit vectors and coordinates."""

    rows: np.ndarray
    units: np.ndarray
    coordinates: np.ndarray

    def halves(self) -> list["_Interval"]:
        if len(self.rows) <= _LEAF_ROWS:
            return [self]
        parts = slice(len(self.rows) // 2), slice(len(self.rows) // 2, None)
        return [
            _Interval(self.rows[part], self.units[part], self.coordinates[part])
            for part in parts
        ]

    def distance_to(self, other: "_Interval") -> float:
        gap_above = self.coordinates.min(axis=0) - other.coordinates.max(axis=0)
        gap_below = other.coordinates.min(axis=0) - self.coordinates.max(axis=0)
        return float(np.linalg.norm(np.maximum(0, np.maximum(gap_above, gap_below))))


def _build_intervals(block: list[dict], row_offset: int) -> dict[str, _Interval]:
    intervals = {}
    for space, group in groupby(block, key=itemgetter("space")):
        points = list(group)
        unit_vectors = np.frombuffer(
            b"".join(point["unit"] for point in points)
        ).reshape(len(points), -1)
        coordinates = np.array([point["coordinates"] for point in points])
        intervals[space] = _Interval(
            row_offset + np.arange(len(points)), unit_vectors, coordinates
        )
        row_offset += len(points)
    return intervals


def _join_intervals(
    left: _Interval, right: _Interval, min_cosine: float, epsilon: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of linked rows one leaf at a time. Each pair appears once, with the lower index first."""
    if left.rows[0] >= right.rows[-1] or left.distance_to(right) > epsilon:
        return
    if max(len(left.rows), len(right.rows)) <= _LEAF_ROWS:
        left_idx, right_idx = np.nonzero(
            (left.units @ right.units.T >= min_cosine)
            & (left.rows[:, None] < right.rows)
        )
        if len(left_idx):
            yield left.rows[left_idx], right.rows[right_idx]
        return
    for left_half in left.halves():
        for right_half in right.halves():
            yield from _join_intervals(left_half, right_half, min_cosine, epsilon)


def _compare_blocks(
    ordered: DataFrame, pairs: DataFrame, min_cosine: float, epsilon: float
) -> DataFrame:
    """Return the link count (``links``) and union-find ``root`` of each linked ``position``, per block pair."""

    def compare_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, block_a, block_b in rows:
            points = block_a if a == b else block_a + block_b
            left = _build_intervals(block_a, 0)
            right = _build_intervals(block_b, len(points) - len(block_b))
            copy_counts = np.array([point["copies"] for point in points])
            link_counts = np.zeros_like(copy_counts)
            roots = np.arange(len(points))
            for space in left.keys() & right.keys():
                for left_rows, right_rows in _join_intervals(
                    left[space], right[space], min_cosine, epsilon
                ):
                    np.add.at(link_counts, left_rows, copy_counts[right_rows])
                    np.add.at(link_counts, right_rows, copy_counts[left_rows])
                    union_pairs(roots, left_rows, right_rows)
            for row in np.flatnonzero(link_counts):
                yield points[row]["position"], int(link_counts[row]), points[
                    roots[row]
                ]["position"]

    point = F.struct("position", "space", "copies", "unit", "coordinates")
    blocks = materialize(
        ordered.groupBy("block").agg(
            F.sort_array(F.collect_list(point)).alias("points")
        ),
        "blocks",
    )
    for side in "ab":
        pairs = join_matching_nulls(
            pairs, blocks.toDF(side, f"block_{side}"), [side], "inner"
        )
    return map_rows(pairs, compare_pairs, "position long, links long, root long")


def _summarise_links(ordered: DataFrame, block_links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``point`` with an exact duplicate or a link."""
    degrees = block_links.groupBy("position").agg(F.sum("links").alias("links"))
    components = connected_components(
        block_links.selectExpr("position AS a", "root AS b")
    ).toDF("position", "component")
    joined = ordered.join(
        degrees.join(components, "position"), "position", "left"
    ).selectExpr(
        "point",
        "first_id",
        "copies - 1 + nvl(links, 0) AS n_links",
        "nvl(component, position) AS component",
    )
    linked = materialize(joined.filter("n_links > 0"), "linked-points")
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_matching_nulls(linked, component_ids, ["component"]).select(
        "point", "n_links", "component_id"
    )
