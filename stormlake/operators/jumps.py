"""Lightning jumps: sudden rises of a state's strike rate, which warn of hail and high winds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INTERVAL_SECONDS = 120
#: Growths before an interval that it is compared with.
HISTORY = 5
LEAST_STRIKES = 20


def lightning_jumps(strikes: DataFrame) -> DataFrame:
    """Count strikes (state_id, timestamp) per state and two minutes, and mark sudden growth.

    A jump has at least 20 strikes, and its growth over the interval before
    exceeds twice the standard deviation of the five growths before it.
    Intervals without strikes count as 0 but give no row; strikes without
    a state are left out.
    """
    number = F.floor(F.unix_seconds("timestamp") / INTERVAL_SECONDS)
    counts = strikes.where(F.col("state_id").isNotNull()).groupBy("state_id", number.alias("interval")).agg(F.count("*").alias("strikes"))
    in_time = Window.partitionBy("state_id").orderBy("interval")
    ago = lambda n: F.coalesce(F.sum("strikes").over(in_time.rangeBetween(-n, -n)), F.lit(0))
    seen = counts.select("*", *[ago(n).alias(f"ago_{n}") for n in range(1, HISTORY + 2)])
    growths = [F.col(f"ago_{n}") - F.col(f"ago_{n + 1}") for n in range(1, HISTORY + 1)]
    total, squares = sum(growths[1:], growths[0]), sum([g * g for g in growths[1:]], growths[0] * growths[0])
    growth = F.col("strikes") - F.col("ago_1")
    # HISTORY times the sum of squared deviations, in whole numbers.
    spread = HISTORY * squares - total * total
    return seen.select(
        "state_id",
        F.timestamp_seconds(F.col("interval") * INTERVAL_SECONDS).alias("interval_start"),
        "strikes",
        growth.alias("growth"),
        F.sqrt(spread / (HISTORY * (HISTORY - 1))).alias("spread"),
        ((F.col("strikes") >= LEAST_STRIKES) & (growth > 0) & (growth * growth * HISTORY * (HISTORY - 1) > 4 * spread)).alias("jump"),
    )
