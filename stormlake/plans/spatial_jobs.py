"""Spatial jobs over the tables in one folder: boundary loading, grid cells and point joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import spatial as sp
from ..operators.cell_cover import assign_states_by_cells, lookup_cells, state_cell_cover
from ..session import cut_lineage
from ..sources.tables import read_shapes, read_store


def states_and_index(spark: SparkSession, base: str, grid: sp.GridSpec = sp.GridSpec()):
    """The parsed state dimension and its lookup index."""
    states = sp.boundary_load(read_shapes(spark, base))
    return states, sp.SpatialIndex.build(states, grid)


def run_boundary_load(spark: SparkSession, base: str) -> DataFrame:
    """The state dimension with micro-degree multipolygons."""
    return sp.boundary_load(read_shapes(spark, base))


def run_state_grid_cells(spark: SparkSession, base: str, cell_deg: float = 1.0, tolerance: float = 0.05) -> DataFrame:
    """Grid cells covered by each state's box grown by the tolerance."""
    return sp.state_grid_cells(sp.boundary_load(read_shapes(spark, base)), cell_deg, tolerance)


def run_state_cell_cover(spark: SparkSession, base: str) -> DataFrame:
    """Map cells wholly inside each state or on its border."""
    return state_cell_cover(sp.boundary_load(read_shapes(spark, base)))


def run_bbox_join(spark: SparkSession, base: str) -> DataFrame:
    """Stored strikes paired with every state whose box holds them."""
    states = sp.boundary_load(read_shapes(spark, base))
    return sp.bbox_join(read_store(spark, base), states)


def run_within_join(spark: SparkSession, base: str) -> DataFrame:
    """Stored strikes paired with every state strictly containing them."""
    _, index = states_and_index(spark, base)
    return sp.within_join(read_store(spark, base), index)


def run_dwithin_join(spark: SparkSession, base: str, tolerance: float = 0.05) -> DataFrame:
    """Stored strikes paired with every state within the tolerance, with the distance."""
    _, index = states_and_index(spark, base, sp.GridSpec(tolerance=tolerance))
    return sp.dwithin_join(read_store(spark, base), index)


def run_assign_states_two_pass(spark: SparkSession, base: str) -> DataFrame:
    """One state per stored strike: containment first, then nearest within 0.05 degrees."""
    _, index = states_and_index(spark, base)
    out = sp.assign_states_two_pass(read_store(spark, base), index)
    return out.select(
        "event_id", "created_at", "geom_x", "geom_y",
        F.col("state_id_new").alias("state_id"), "match_pass", "distance",
    )


def run_assign_states_by_cells(spark: SparkSession, base: str) -> DataFrame:
    """One state per stored strike, looked up by map cell; strikes near borders and coasts are tested against polygons."""
    states, index = states_and_index(spark, base)
    out = assign_states_by_cells(read_store(spark, base), cut_lineage(lookup_cells(states)), index)
    return out.select(
        "event_id", "created_at", "geom_x", "geom_y",
        F.col("state_id_new").alias("state_id"), "match_pass", "distance",
    )


def run_match_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Rows matched by each assignment pass and the share assigned."""
    _, index = states_and_index(spark, base)
    return sp.match_coverage(sp.assign_states_two_pass(read_store(spark, base), index))
