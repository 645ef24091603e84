"""Exact 2D nearest-neighbour search between points and sites, without a cross join.

The sites' bounding box is subdivided into a hierarchical grid. At each level, per-cell bounding boxes are used to
prune cells that cannot contain a point's nearest site. Points are compared with individual sites only in leaf cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    lit,
    struct,
)

from millrace.operators.joins import Lookup, lookup_join
from millrace.sources.workspace import materialize, materialize_with_metrics, release

# Subdivisions per axis at each grid level. Beyond the maximum level, double precision cannot distinguish cells.
_SPLITS_PER_AXIS = 8
_MAX_LEVEL = 17

# Distances that are equal to this many decimal places are treated as ties.
_DECIMALS = 12

_POSITION = ["x", "y"]


def with_nearest_site(
    points: DataFrame, sites: DataFrame, leaf_sites: int = 64
) -> DataFrame:
    """Add the nearest site's ``label`` and Euclidean ``distance`` to each point.

    Both inputs need finite ``x`` and ``y``. Ties go to the lowest label, and the result is empty if ``sites`` is.
    Cells are subdivided until none has more than ``leaf_sites`` positions; this setting does not affect the result.
    """
    x = col("x")
    y = col("y")
    points = materialize(points)
    extent = greatest(F.max(x) - F.min(x), F.max(y) - F.min(y))
    unique_sites = sites.groupBy(_POSITION).agg(F.min("label").alias("label"))
    sites, bbox = materialize_with_metrics(
        unique_sites, x=F.min(x), y=F.min(y), extent=extent, fullest=count("*")
    )

    def get_cell_id(level: int) -> Column:
        """Return the grid cell at ``level``. All sites lie strictly within the single level-0 cell."""
        coords = (
            (col(axis) - bbox[axis])
            / (1.01 * (bbox["extent"] or 1))
            * float(_SPLITS_PER_AXIS**level)
            for axis in _POSITION
        )
        return array(*map(floor, coords))

    candidates = materialize(
        points.select(
            *_POSITION, lit([0, 0]).cast("array<bigint>").alias("cell")
        ).distinct()
    )
    level, max_cell_sites = 0, bbox["fullest"]
    while max_cell_sites > leaf_sites and level < _MAX_LEVEL:
        subcells = _build_subcell_lookup(
            sites, get_cell_id(level), get_cell_id(level + 1)
        )
        previous = candidates
        candidates = materialize(
            _prune_candidates(subcells.join_to(candidates, ["cell"]))
        )
        release(previous, subcells.table)
        level, max_cell_sites = level + 1, subcells.measured["fullest"]

    leaves = sites.groupBy(get_cell_id(level).alias("cell")).agg(
        collect_list(struct("*")).alias("sites")
    )
    distance = hypot(x - col("site.x"), y - col("site.y"))
    nearest = (
        lookup_join(candidates, leaves, ["cell"])
        .select(*_POSITION, explode("sites").alias("site"))
        .groupBy(_POSITION)
        .agg(
            F.min(
                struct(
                    F.round(distance, _DECIMALS),
                    "site.label",
                    distance.alias("distance"),
                )
            ).alias("best")
        )
    )
    return lookup_join(
        points, nearest.select(*_POSITION, "best.label", "best.distance"), _POSITION
    )


def _build_subcell_lookup(sites: DataFrame, cell: Column, subcell: Column) -> Lookup:
    """Build a lookup from each cell to its non-empty subcells (``parts``) and their sites' bounding boxes."""
    bounds = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in _POSITION
        for agg_fn in (F.min, F.max)
    ]
    bboxes = sites.groupBy(cell.alias("cell"), subcell.alias("part")).agg(
        count("*").alias("sites"), *bounds
    )
    subcell_struct = struct(*bboxes.drop("cell", "sites").columns)
    cells = bboxes.groupBy("cell").agg(
        collect_list(subcell_struct).alias("parts"), F.max("sites").alias("sites")
    )
    return Lookup.of(cells, fullest=F.max("sites"))


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """For each point, keep subcells whose minimum distance does not exceed any subcell's maximum distance."""
    min_offsets, max_offsets = (
        [col(f"{bound}_{axis}") - col(axis) for axis in _POSITION]
        for bound in ("min", "max")
    )
    min_distance = hypot(
        *(greatest(low, -high, lit(0.0)) for low, high in zip(min_offsets, max_offsets))
    )
    max_distance = hypot(
        *(greatest(-low, high) for low, high in zip(min_offsets, max_offsets))
    )
    return (
        candidates.select(*_POSITION, inline("parts"))
        .withColumn("bound", F.min(max_distance).over(Window.partitionBy(_POSITION)))
        .filter(min_distance <= col("bound") + 2 * 10.0**-_DECIMALS)
        .select(*_POSITION, col("part").alias("cell"))
    )
