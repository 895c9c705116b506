"""State assignment of stored strikes: backfill, reassign, reset and two-pass assignment.

Each function maps the strike table to its next version with one narrow
projection over broadcast lookup tables (see ``operators.spatial``); strikes
are never shuffled and never regrouped, so repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.spatial import (
    SpatialIndex,
    assign_states_two_pass,
    containing_state,
)
from ..schema import STORE_COLUMNS
from ..session import cut_lineage


def _store_form(df: DataFrame, state: F.Column) -> DataFrame:
    return df.select(*[state.cast("bigint").alias("state_id") if c == "state_id" else F.col(c) for c in STORE_COLUMNS])


def backfill_states(strikes: DataFrame, index: SpatialIndex) -> DataFrame:
    """Unassigned rows get the lowest id of a state containing them; assigned rows keep theirs."""
    looked = containing_state(strikes.select(*STORE_COLUMNS), index)
    return _store_form(looked, F.coalesce(F.col("state_id"), F.col("state_id_new")))


def reassign_states(strikes: DataFrame, index: SpatialIndex) -> DataFrame:
    """Every row gets the containing state; rows contained by none keep their old value."""
    looked = containing_state(strikes.select(*STORE_COLUMNS), index)
    return _store_form(looked, F.coalesce(F.col("state_id_new"), F.col("state_id")))


def reset_states(strikes: DataFrame) -> DataFrame:
    """Clear every row's state."""
    return _store_form(strikes.select(*STORE_COLUMNS), F.lit(None))


def assign_all_two_pass(strikes: DataFrame, index: SpatialIndex) -> DataFrame:
    """Every row gets its two-pass state (containment, else nearest within tolerance); old ids are discarded."""
    looked = assign_states_two_pass(strikes.select(*STORE_COLUMNS), index)
    return _store_form(looked, F.col("state_id_new"))


def assign_unassigned_two_pass(strikes: DataFrame, index: SpatialIndex) -> DataFrame:
    """Rows without a state get their two-pass state; assigned rows keep theirs.

    The states found are materialised, as a write by time reads its rows twice.
    """
    strikes = strikes.select(*STORE_COLUMNS)
    looked = assign_states_two_pass(strikes.where(F.col("state_id").isNull()), index)
    found = cut_lineage(_store_form(looked, F.col("state_id_new")))
    return found.unionByName(strikes.where(F.col("state_id").isNotNull()))
