"""The layout by place and time, and the master table's order of time.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stormlake.operators.place_time import BITS, strikes_near, with_curve, write_by_place_and_time
from stormlake.plans.warehouse import Warehouse
from stormlake.schema import SHAPES_SCHEMA, STORE_SCHEMA

from .test_plans import plan_text

START = dt.datetime(2022, 1, 1)
MINUTES = 3 * 365 * 24 * 60


def _strikes(count: int, seed: int = 4) -> list[tuple]:
    """Strikes over a box of 20 by 20 degrees and three years; a third of them in one place."""
    draw, rows = random.Random(seed), []
    for n in range(count):
        x, y = (81.5, 27.25) if n % 3 == 0 else (draw.uniform(70, 90), draw.uniform(10, 30))
        rows.append((n, Decimal(f"{y:.6f}"), Decimal(f"{x:.6f}"), START + dt.timedelta(minutes=draw.randrange(MINUTES)), Decimal(5), "CG", 0, None, START))
    return rows


def test_curve_takes_bits_in_turn(spark):
    rows = _strikes(200)
    columns = [[row[2] for row in rows], [row[1] for row in rows], [row[3] for row in rows]]
    for row in with_curve(spark.createDataFrame(rows, STORE_SCHEMA)).collect():
        expected = 0
        for place, (values, value) in enumerate(zip(columns, (row.longitude, row.latitude, row.timestamp))):
            step = int(float((value - min(values)) / (max(values) - min(values))) * ((1 << BITS) - 1) + 1e-6)
            expected |= sum((step >> bit & 1) << (3 * bit + place) for bit in range(BITS))
        assert row.curve >> 12 == expected >> 12  # the last steps may be rounded


def test_lookups_read_few_files(spark, tmp_path):
    rows, path = _strikes(20_000), str(tmp_path / "stored")
    write_by_place_and_time(spark.createDataFrame(rows, STORE_SCHEMA), path, files=128)
    stored = spark.read.parquet(path)
    assert stored.count() == len(rows)

    near = strikes_near(stored, 75.0, 20.0, 1.0, "2023-03-01", "2023-04-30")
    low, high = dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 30)
    expected = {r[0] for r in rows if low <= r[3] <= high and (r[2] - 75) ** 2 + (r[1] - 20) ** 2 <= 1}
    assert expected and {row.event_id for row in near.collect()} == expected
    plan = plan_text(near)
    for column in ("longitude", "latitude", "timestamp"):
        assert f"GreaterThanOrEqual({column}" in plan  # reaches the scan

    ends = [end(name).alias(f"{end.__name__}_{name}") for name in ("longitude", "latitude", "timestamp") for end in (F.min, F.max)]
    boxes = stored.groupBy(F.col("_metadata.file_path")).agg(*ends).collect()
    in_place = [b for b in boxes if b.min_longitude <= 76 and b.max_longitude >= 74 and b.min_latitude <= 21 and b.max_latitude >= 19]
    in_both = [b for b in in_place if b.min_timestamp <= high and b.max_timestamp >= low]
    assert len(boxes) > 100 and len(in_place) < len(boxes) / 4 and len(in_both) < len(boxes) / 10


@pytest.mark.parametrize("rows", [[], _strikes(1), _strikes(1) * 3])
def test_tables_without_extent(spark, tmp_path, rows):
    path = str(tmp_path / "stored")
    write_by_place_and_time(spark.createDataFrame(rows, STORE_SCHEMA), path)
    assert spark.read.schema(STORE_SCHEMA).parquet(path).count() == len(rows)


def test_master_table_is_in_order_of_time(spark, tmp_path):
    spark.createDataFrame(_strikes(500), STORE_SCHEMA).repartition(5).write.parquet(str(tmp_path / "stored"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt_strikes(str(tmp_path / "stored"))
    shapes = spark.createDataFrame([(1, "North", None, "N", "POLYGON ((70 10, 80 10, 80 20, 70 20, 70 10))")], SHAPES_SCHEMA)
    result = warehouse.refresh_views(shapes)
    assert result.published
    spans = []
    for file in glob.glob(f"{result.master_path}/*.parquet"):
        times = pq.read_table(file, columns=["timestamp"]).column(0).to_pylist()
        assert times == sorted(times)
        spans += [(times[0], times[-1])] if times else []
    spans.sort()
    assert all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))
