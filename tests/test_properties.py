"""Properties: Python's number grammar, counters that add up, results independent of partitioning."""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stormlake.functions.intensity import INTENSITY_LEVELS, intensity_class
from stormlake.functions.numbers import py_float, py_int64
from stormlake.operators import aggregates as agg
from stormlake.operators import spatial as sp
from stormlake.operators.strikes import filter_intensity
from stormlake.sources.tables import read_shapes, read_store

from .helpers import data_root

NUMBER_TEXT = st.lists(
    st.text(alphabet="0123456789._eE+-naifINFty \t", min_size=0, max_size=10),
    min_size=50, max_size=200,
)


def python_float(s):
    try:
        return float(s)
    except ValueError:
        return None


def python_int64(s):
    try:
        v = int(s)
    except ValueError:
        return None
    return v if -(1 << 63) <= v < (1 << 63) else None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=NUMBER_TEXT)
def test_number_grammar_matches_python(spark, texts):
    schema = StructType([StructField("t", StringType())])
    df = spark.createDataFrame([(t,) for t in texts], schema)
    got = df.select("t", py_float(F.col("t")).alias("f"), py_int64(F.col("t")).alias("i")).collect()
    for row in got:
        assert same(row.f, python_float(row.t)), row.t
        assert row.i == python_int64(row.t), row.t


def test_daily_totals_add_up_to_strikes(spark):
    base = os.path.join(data_root(), "odd")
    store, shapes = read_store(spark, base), read_shapes(spark, base)
    daily = agg.daily_summary(store, shapes)
    totals = daily.agg(F.sum("total_strikes"), F.sum(F.col("low_count") + F.col("medium_count") + F.col("high_count"))).first()
    n = store.count()
    assert totals[0] == n
    assert totals[1] == n
    per_state = agg.state_stats(store, shapes, "1900-01-01", "2100-01-01").agg(F.sum("strikes")).first()[0]
    assert per_state == store.where(F.col("timestamp").isNotNull()).count()


def test_assignment_independent_of_partitioning(spark):
    base = os.path.join(data_root(), "odd")
    store = read_store(spark, base)
    index = sp.SpatialIndex.build(sp.boundary_load(read_shapes(spark, base)))
    cols = ["event_id", "created_at", "state_id_new", "match_pass"]
    one = sp.assign_states_two_pass(store, index).select(*cols)
    other = sp.assign_states_two_pass(store.repartition(5), index).select(*cols)
    assert one.count() == store.count()
    assert one.exceptAll(other).count() == 0
    assert other.exceptAll(one).count() == 0


def test_intensity_filter_matches_class(spark):
    store = read_store(spark, os.path.join(data_root(), "odd"))
    for level in INTENSITY_LEVELS + ("Unknown",):
        by_range = filter_intensity(store, level)
        by_class = store.where(intensity_class(F.col("radiance")) == level)
        assert by_range.exceptAll(by_class).count() == 0
        assert by_class.exceptAll(by_range).count() == 0
