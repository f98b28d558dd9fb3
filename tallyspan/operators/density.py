"""Grid-based DBSCAN clustering in pure Spark SQL, following Gan and Tao (SIGMOD 2015).

Cells are small enough that all points in a cell are neighbors. Every point in a dense cell is
therefore a core point without any distance computation, and clusters are connected components of
cells rather than points. Only the few points in each sparse cell are compared against neighboring
cells, which keeps the cost linear at any density.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    expr,
    get,
    max_by,
    min_by,
    rint,
    struct,
)

from tallyspan.functions.vectors import distance
from tallyspan.operators.components import connected_components
from tallyspan.operators.joins import join_lookup
from tallyspan.settings import require_at_least
from tallyspan.workspace import store

MAX_DIM = 4


@dataclass(frozen=True)
class _Grid:
    dim: int
    radius: float

    @property
    def side(self) -> float:
        """Cell side length, rounded down to a power of two so that division by it is exact."""
        return 2.0 ** math.floor(math.log2(self.radius / math.sqrt(self.dim)))

    def cell(self) -> Column:
        """Return the cell index of ``vec`` as doubles, since coordinates may overflow integers."""
        coords = [get("vec", axis) / self.side for axis in range(self.dim)]
        return struct([rint(x) - (rint(x) > x).cast("int") + 0.0 for x in coords])

    def surroundings(self) -> Column:
        """Explode ``cell`` into itself and every cell that may contain neighbors of its points."""
        max_offset = math.ceil(self.radius / self.side)
        offsets = product(range(-max_offset, max_offset + 1), repeat=self.dim)
        cells = (
            ", ".join(f"cell.col{i} + {delta}" for i, delta in enumerate(offset, 1))
            for offset in offsets
        )
        return expr(
            f"explode(array_distinct(array({', '.join(f'struct({c})' for c in cells)})))"
        )

    def near(self, a: Column | str, b: Column | str) -> Column:
        return distance(a, b, self.dim) <= self.radius

    def near_box(self, vec: str, extremes: str) -> Column:
        """Check whether a point is within the radius of the bounding box of ``extremes``."""
        nearest = [
            expr(
                f"least(greatest({vec}[{i}], {extremes}[{2 * i}][{i}]), {extremes}[{2 * i + 1}][{i}])"
            )
            for i in range(self.dim)
        ]
        return self.near(vec, array(nearest))


def density_clusters(
    points: DataFrame, dim: int, radius: float, min_neighbors: int
) -> DataFrame:
    """Run DBSCAN and return each point's ``id``, ``role``, ``cluster_id`` and ``cluster_size``.

    A ``core`` point has at least ``min_neighbors`` other points within ``radius``. Connected core
    points form a cluster, identified by its lowest core id. A ``border`` point joins the cluster of
    its nearest core neighbor, with ties broken by lowest id. All other points are ``noise`` and
    have no cluster.
    """
    require_at_least(0, min_neighbors=min_neighbors)
    if not (1 <= dim <= MAX_DIM and 0 < radius < math.inf):
        raise ValueError(
            f"need 1 to {MAX_DIM} dimensions and a radius above 0: {dim}, {radius}"
        )
    grid = _Grid(dim, radius)
    points = store(
        points.select("id", "vec", grid.cell().alias("cell")), "gridded-points"
    )
    cell_sizes = store(points.groupBy("cell").agg(count("*").alias("n")), "cell-sizes")

    def join_points_by_cell(lookup: DataFrame, how: str = "inner") -> DataFrame:
        return join_lookup(points, lookup, ["cell"], "id", how, cell_sizes)

    sparse_points = join_points_by_cell(
        cell_sizes.where(col("n") <= min_neighbors), "left_semi"
    )
    queries = sparse_points.select("id", "vec", grid.surroundings()).toDF(
        "visitor", "origin", "cell"
    )
    neighbors = join_points_by_cell(store(queries, "visits")).withColumn(
        "dist", distance("vec", "origin", dim)
    )
    neighbors = store(
        neighbors.where(col("dist") <= radius).drop("vec", "origin"), "sightings"
    )
    non_core = neighbors.groupBy("visitor").count().where(col("count") <= min_neighbors)
    non_core = store(non_core.selectExpr("visitor as id"), "lonely-points")

    core_points = store(points.join(non_core, "id", "left_anti"), "core-points")
    nearest_core = neighbors.join(non_core, "id", "left_anti").groupBy("visitor")
    nearest_core = nearest_core.agg(expr("min_by(cell, (dist, id))")).toDF("id", "cell")
    non_core_roles = non_core.join(nearest_core, "id", "left").selectExpr(
        "*", "if(cell is null, 'noise', 'border')"
    )
    roles = store(
        core_points.selectExpr("id", "cell", "'core' as role").union(non_core_roles),
        "roles",
    )

    member_counts = roles.groupBy("cell").agg(count("*").alias("n"))
    cells = store(
        member_counts.join(_cluster_cells(core_points, grid), "cell", "left"),
        "cell-clusters",
    )
    cluster_sizes = (
        cells.dropna().groupBy("cluster_id").agg(F.sum("n").alias("cluster_size"))
    )
    cells = join_lookup(cells, cluster_sizes, ["cluster_id"], "cell", "left")
    clustered = join_lookup(roles, cells, ["cell"], "id", sizes=member_counts)
    return clustered.select("id", "role", "cluster_id", "cluster_size")


def _cluster_cells(core_points: DataFrame, grid: _Grid) -> DataFrame:
    """Return the ``cluster_id`` of every ``cell`` that contains core points."""
    extremes = [
        agg("vec", get("vec", i)) for i in range(grid.dim) for agg in (min_by, max_by)
    ]
    cells = core_points.groupBy("cell").agg(
        F.min("id").alias("id"), array(extremes).alias("tips")
    )
    cells = store(cells, "core-cells")

    def pair_adjacent_cells(df: DataFrame) -> DataFrame:
        row_struct = struct("*")
        neighbor_cells = df.select(
            row_struct.alias("a"), grid.surroundings().alias("cell")
        )
        return neighbor_cells.join(
            df.select(row_struct.alias("b"), "cell"), "cell"
        ).where("a.id < b.id")

    def assign_components(edges: DataFrame) -> DataFrame:
        labeled = cells.join(connected_components(edges), "id", "left")
        return store(
            labeled.withColumn("component", coalesce("component", "id")), "core-cells"
        )

    # Comparing only each cell's extreme points finds nearly all edges between cells.
    is_connected = exists(
        "a.tips", lambda p: exists("b.tips", lambda q: grid.near(p, q))
    )
    edges = store(
        pair_adjacent_cells(cells)
        .where(is_connected)
        .selectExpr("a.id as a", "b.id as b"),
        "cell-links",
    )
    unresolved_pairs = store(
        pair_adjacent_cells(assign_components(edges)).where(
            "a.component != b.component"
        ),
        "cell-pairs",
    )

    def get_boundary_points(side: str, other_side: str) -> DataFrame:
        cell_pairs = unresolved_pairs.selectExpr(
            f"{side}.cell", f"{other_side}.tips", "a.id as a", "b.id as b"
        )
        candidates = join_lookup(core_points, cell_pairs, ["cell"], "id").where(
            grid.near_box("vec", "tips")
        )
        return candidates.select("a", "b", col("vec").alias(f"vec_{side}")).distinct()

    extra_edges = (
        get_boundary_points("a", "b")
        .join(get_boundary_points("b", "a"), ["a", "b"])
        .where(grid.near("vec_a", "vec_b"))
    )
    clusters = assign_components(edges.union(extra_edges.select("a", "b")))
    return clusters.selectExpr("cell", "component as cluster_id")
