"""Load-test strikes: repeatability, ranges, class shares and a round trip through validation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormlake.operators.synthetic import synthetic_strikes
from stormlake.operators.validate import conform_to_schema
from stormlake.schema import RAW_FIELDS, STORE_COLUMNS

LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
N = 200_000


@pytest.fixture(scope="module")
def generated(spark):
    ids = spark.range(1, N + 1, numPartitions=8).withColumnRenamed("id", "event_id")
    return synthetic_strikes(ids, seed=7, loaded_at=LOADED).cache()


def test_same_rows_for_any_partitioning(spark, generated):
    ids = spark.range(1, N + 1, numPartitions=3).withColumnRenamed("id", "event_id").repartition(5)
    other = synthetic_strikes(ids, seed=7, loaded_at=LOADED)
    assert generated.columns == STORE_COLUMNS
    assert other.exceptAll(generated).count() == 0
    assert generated.exceptAll(other).count() == 0
    shifted = synthetic_strikes(ids, seed=8, loaded_at=LOADED)
    assert shifted.exceptAll(generated).count() > N * 0.99


def test_ranges_and_null_state(generated):
    r = generated.agg(
        F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude"),
        F.min("radiance"), F.max("radiance"), F.count_if(F.col("state_id").isNotNull()),
        F.min(F.year("timestamp")), F.max(F.year("timestamp")),
        F.count_if((F.month("timestamp") == 2) & (F.dayofmonth("timestamp") == 29)),
        F.count_if(F.col("timestamp").isNull() | F.col("flash_type").isNull() | F.col("quality_flag").isNull()),
    ).first()
    assert 6.5 <= float(r[0]) and float(r[1]) <= 35.5
    assert 68.0 <= float(r[2]) and float(r[3]) <= 97.5
    assert 10.0 <= float(r[4]) and float(r[5]) <= 300.0
    assert r[6] == 0
    assert (r[7], r[8]) == (2021, 2026)
    assert r[9] == 0
    assert r[10] == 0


def test_class_shares(generated):
    def shares(col):
        return {row[0]: row[1] / N for row in generated.groupBy(col).count().collect()}

    flash = shares("flash_type")
    assert set(flash) == {"CG", "IC", "CC"}
    assert abs(flash["CG"] - 0.60) < 0.01 and abs(flash["IC"] - 0.30) < 0.01 and abs(flash["CC"] - 0.10) < 0.01
    quality = shares("quality_flag")
    assert abs(quality[0] - 0.90) < 0.01 and abs(quality[1] - 0.08) < 0.005 and abs(quality[2] - 0.02) < 0.003
    months = {row[0]: row[1] / N for row in generated.groupBy(F.month("timestamp")).count().collect()}
    for m, w in zip(range(1, 13), [1, 1, 1, 1, 2, 4, 4, 4, 4, 2, 1, 1]):
        assert abs(months[m] - w / 26) < 0.01


def test_round_trip_through_validation(generated):
    # The generated rows, printed as feed text, must all pass validation and
    # conform back to exactly the same stored values.
    sample = generated.where(F.col("event_id") <= 20_000)
    feed = sample.select(
        F.lit("synthetic.csv").alias("source_file"),
        F.col("event_id").alias("line_no"),
        F.lit(LOADED).cast("timestamp").alias("received_at"),
        *[F.col(c).cast("string").alias(c) for c in RAW_FIELDS[:3]],
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("timestamp"),
        *[F.col(c).cast("string").alias(c) for c in RAW_FIELDS[4:]],
    )
    back = conform_to_schema(feed, LOADED)
    assert back.count() == 20_000
    assert back.exceptAll(sample.select(*back.columns)).count() == 0
