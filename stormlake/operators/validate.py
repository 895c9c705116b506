"""Validation of raw feed lines: parsing, ordered rejection reasons, conforming.

Each feed line carries seven text fields. The checks run in a fixed order and
their messages are joined with ``'; '``; four checks stop the list (marked
*stop* below), keeping earlier messages and suppressing later ones:

1. ``invalid lat/lon`` when a coordinate is not a number (*stop*)
2. ``latitude V outside <region> bounds`` unless the latitude is in range
3. ``longitude V outside <region> bounds`` likewise
4. ``invalid event_id`` unless the id is a 64-bit integer (*stop*)
5. ``radiance cannot be negative``
6. ``invalid radiance`` when it is not a number, NaN, or too large for the
   stored four-place column (*stop*)
7. ``invalid flash_type: F`` unless the trimmed, upper-cased text is CG, IC or CC
8. ``invalid quality_flag: Q`` unless the trimmed text is 0, 1 or 2
9. ``invalid timestamp format`` (*stop*)

Every check is a column expression, so validation is one narrow projection
with no shuffle and no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import py_float, py_float_repr, py_int64, round_to_scale
from ..functions.text import empty_if_null, py_strip
from ..functions.timeparse import event_time_parts, instant_from_parts, parse_event_time, usual_event_time
from ..functions.intensity import FLASH_TYPES

# Quality flags accepted, as exact text after trimming.
QUALITY_FLAGS = ("0", "1", "2")


@dataclass(frozen=True)
class Box:
    """Accepted coordinate box, inclusive, and the region name used in messages."""

    lat_min: float = 6.5
    lat_max: float = 35.5
    lon_min: float = 68.0
    lon_max: float = 97.5
    region: str = "India"


DEFAULT_BOX = Box()

# Parsed helper columns added by ``parse_fields``.
PARSED = ["_id", "_lat", "_lon", "_rad", "_rad_dec", "_flash", "_qtext", "_ts"]


def parse_fields(feed: DataFrame) -> DataFrame:
    """Add parsed values of the seven raw text fields as helper columns.

    Parsing runs in stages (trimmed text, numbers and time groups, derived
    values), each a projection of the previous one, so every regular
    expression is evaluated once per field and row.
    """
    texts = feed.select(
        "*",
        py_strip(F.col("event_id")).alias("_id_s"),
        py_strip(F.col("latitude")).alias("_lat_s"),
        py_strip(F.col("longitude")).alias("_lon_s"),
        py_strip(F.col("radiance")).alias("_rad_s"),
        usual_event_time(F.col("timestamp")).alias("_t_usual"),
    ).withColumn("_t_parts", F.when(F.isnull("_t_usual"), event_time_parts(F.col("timestamp"))))
    numbers = texts.select(
        "*",
        py_int64(F.col("_id_s"), stripped=True).alias("_id"),
        py_float(F.col("_lat_s"), stripped=True).alias("_lat"),
        py_float(F.col("_lon_s"), stripped=True).alias("_lon"),
        py_float(F.col("_rad_s"), stripped=True).alias("_rad"),
        F.upper(py_strip(empty_if_null(F.col("flash_type")))).alias("_flash"),
        py_strip(empty_if_null(F.col("quality_flag"))).alias("_qtext"),
        F.coalesce(F.col("_t_usual"), instant_from_parts(F.col("_t_parts"))).alias("_ts"),
    ).drop("_id_s", "_lat_s", "_lon_s", "_rad_s", "_t_usual", "_t_parts")
    return numbers.withColumn("_rad_dec", round_to_scale(F.col("_rad"), 10, 4))


def _outside(v: Column, lo: float, hi: float) -> Column:
    return F.isnan(v) | (v < lo) | (v > hi)


def lat_error(box: Box = DEFAULT_BOX) -> Column:
    v = F.col("_lat")
    return F.when(
        _outside(v, box.lat_min, box.lat_max),
        F.concat(F.lit("latitude "), py_float_repr(v), F.lit(f" outside {box.region} bounds")),
    )


def lon_error(box: Box = DEFAULT_BOX) -> Column:
    v = F.col("_lon")
    return F.when(
        _outside(v, box.lon_min, box.lon_max),
        F.concat(F.lit("longitude "), py_float_repr(v), F.lit(f" outside {box.region} bounds")),
    )


def numeric_ok() -> Column:
    return F.col("_lat").isNotNull() & F.col("_lon").isNotNull()


def radiance_negative() -> Column:
    """Below zero, negative infinity included; -0.0 and zero are fine."""
    v = F.col("_rad")
    return v.isNotNull() & ~F.isnan(v) & (v < 0)


def radiance_invalid() -> Column:
    """Not a number, NaN, positive infinity, or too large once rounded to four places."""
    v = F.col("_rad")
    return v.isNull() | F.isnan(v) | ((v >= 0) & F.col("_rad_dec").isNull())


def flash_ok() -> Column:
    return F.col("_flash").isin(*FLASH_TYPES)


def quality_ok() -> Column:
    return F.col("_qtext").isin(*QUALITY_FLAGS)


def error_list(box: Box = DEFAULT_BOX, staged: bool = False) -> Column:
    """The ordered rejection reasons joined by '; ', or null for a valid line.

    With ``staged`` the per-axis messages are read from ``_lat_err`` and
    ``_lon_err`` columns computed in an earlier projection.
    """
    if staged:
        la, lo = F.col("_lat_err"), F.col("_lon_err")
    else:
        la, lo = lat_error(box), lon_error(box)
    neg = F.when(radiance_negative(), F.lit("radiance cannot be negative"))
    flash = F.when(~flash_ok(), F.concat(F.lit("invalid flash_type: "), F.col("_flash")))
    qual = F.when(~quality_ok(), F.concat(F.lit("invalid quality_flag: "), F.col("_qtext")))
    ts = F.when(F.col("_ts").isNull(), F.lit("invalid timestamp format"))
    rest = F.concat_ws("; ", la, lo, neg, flash, qual, ts)
    return (
        F.when(~numeric_ok(), F.lit("invalid lat/lon"))
        .when(F.col("_id").isNull(), F.concat_ws("; ", la, lo, F.lit("invalid event_id")))
        .when(radiance_invalid(), F.concat_ws("; ", la, lo, neg, F.lit("invalid radiance")))
        .when(rest != "", rest)
    )


def conformed_columns() -> list[Column]:
    """Typed values of a valid line in the stored schema (without created_at)."""
    return [
        F.col("_id").alias("event_id"),
        round_to_scale(F.col("_lat"), 9, 6).alias("latitude"),
        round_to_scale(F.col("_lon"), 9, 6).alias("longitude"),
        F.col("_ts").alias("timestamp"),
        F.col("_rad_dec").alias("radiance"),
        F.col("_flash").alias("flash_type"),
        F.coalesce(F.col("_qtext").try_cast("smallint"), F.lit(0).cast("smallint")).alias("quality_flag"),
    ]


def validate(feed: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Feed lines with parsed helper columns and ``errors`` (null when valid).

    ``errors`` is produced by a one-row ``inline`` generator. Later filters
    and join keys on it (valid lines only, rejected lines only) then stop
    at the generator instead of being pushed down and re-evaluating the whole
    parse expression inside the filter, so each line is parsed once.
    """
    p = parse_fields(feed)
    staged = p.select("*", lat_error(box).alias("_lat_err"), lon_error(box).alias("_lon_err"))
    keep = [c for c in staged.columns if c not in ("_lat_err", "_lon_err")]
    return staged.select(*keep, F.inline(F.array(F.struct(error_list(box, staged=True).alias("errors")))))


def validate_feed_rows(feed: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """One row per feed line with its ordered rejection reasons (null when valid)."""
    return validate(feed, box).select("source_file", "line_no", "errors")


def parse_numeric_fields(feed: DataFrame) -> DataFrame:
    """The id, coordinates and radiance of each line as numbers, null where the text is not one."""
    p = parse_fields(feed)
    return p.select(
        "source_file", "line_no",
        F.col("_id").alias("event_id_value"),
        F.col("_lat").alias("latitude_value"),
        F.col("_lon").alias("longitude_value"),
        F.col("_rad").alias("radiance_value"),
        numeric_ok().alias("numeric_ok"),
    )


def check_bounds(feed: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Per-axis box messages for lines whose coordinates both parse."""
    p = parse_fields(feed).where(numeric_ok())
    return p.select("source_file", "line_no", lat_error(box).alias("lat_error"), lon_error(box).alias("lon_error"))


def check_radiance(feed: DataFrame) -> DataFrame:
    """Radiance status (ok, negative or invalid) and the four-place value when ok."""
    p = parse_fields(feed)
    status = (
        F.when(radiance_negative(), F.lit("negative"))
        .when(radiance_invalid(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    return p.select(
        "source_file", "line_no", status.alias("radiance_status"),
        F.when(status == "ok", F.col("_rad_dec")).alias("radiance_value"),
    )


def normalize_flash_type(feed: DataFrame) -> DataFrame:
    """Trimmed, upper-cased flash type and whether it is CG, IC or CC."""
    p = parse_fields(feed)
    return p.select("source_file", "line_no", F.col("_flash").alias("flash_norm"), flash_ok().alias("flash_ok"))


def check_quality_flag(feed: DataFrame) -> DataFrame:
    """Trimmed quality-flag text, whether it is exactly 0, 1 or 2, and its value."""
    p = parse_fields(feed)
    return p.select(
        "source_file", "line_no",
        F.col("_qtext").alias("quality_text"),
        quality_ok().alias("quality_ok"),
        F.when(quality_ok(), F.col("_qtext").try_cast("smallint")).alias("quality_value"),
    )


def parse_timestamp(feed: DataFrame) -> DataFrame:
    """Event time of each line as a UTC instant, with whether it parsed."""
    ts = parse_event_time(F.col("timestamp"))
    return feed.select("source_file", "line_no", ts.alias("event_time"), ts.isNotNull().alias("ts_ok"))


def split_valid_rejected(feed: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Every line once per occurrence, marked valid (with typed values) or rejected (with reasons)."""
    v = validate(feed, box)
    valid = F.col("errors").isNull()
    typed = conformed_columns()
    names = ["event_id", "latitude", "longitude", "timestamp", "radiance", "flash_type", "quality_flag"]
    cols = {n: F.when(valid, c) for n, c in zip(names, typed)}
    return v.select(
        "source_file", "line_no",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("side"),
        "errors",
        cols["event_id"].alias("event_id"),
        cols["latitude"].alias("latitude"),
        cols["longitude"].alias("longitude"),
        cols["timestamp"].alias("event_time"),
        cols["radiance"].alias("radiance"),
        cols["flash_type"].alias("flash_type"),
        cols["quality_flag"].alias("quality_flag"),
    )


def conform_to_schema(feed: DataFrame, loaded_at, box: Box = DEFAULT_BOX) -> DataFrame:
    """Valid lines as rows of the stored schema, stamped with the load time."""
    from ..functions.timeparse import bound_literal

    v = validate(feed, box).where(F.col("errors").isNull())
    return v.select(*conformed_columns(), bound_literal(loaded_at).alias("created_at"))


# Reason labels counted by ``reject_reason_counts``, each with the message
# prefix that identifies it.
REASONS = [
    ("invalid lat/lon", "invalid lat/lon"),
    ("latitude outside bounds", "latitude "),
    ("longitude outside bounds", "longitude "),
    ("invalid event_id", "invalid event_id"),
    ("radiance cannot be negative", "radiance cannot be negative"),
    ("invalid radiance", "invalid radiance"),
    ("invalid flash_type", "invalid flash_type:"),
    ("invalid quality_flag", "invalid quality_flag:"),
    ("invalid timestamp format", "invalid timestamp format"),
]


def reason_flags(box: Box = DEFAULT_BOX) -> list[Column]:
    """One boolean per reason: whether the line's message list holds it.

    Computed from the checks themselves rather than by splitting the joined
    text, since quoted values may contain the separator.
    """
    la, lo = lat_error(box).isNotNull(), lon_error(box).isNotNull()
    num = numeric_ok()
    id_ok = F.col("_id").isNotNull()
    rad_bad = radiance_invalid()
    after_num = num
    after_id = num & id_ok
    after_rad = after_id & ~rad_bad
    return [
        ~num,
        after_num & la,
        after_num & lo,
        after_num & ~id_ok,
        after_id & radiance_negative(),
        after_id & rad_bad,
        after_rad & ~flash_ok(),
        after_rad & ~quality_ok(),
        after_rad & F.col("_ts").isNull(),
    ]


def reject_reason_counts(feed: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Rejected lines per reason, repeats included; a line counts under each of its reasons."""
    p = parse_fields(feed)
    flags = reason_flags(box)
    counts = p.agg(*[F.count_if(f).alias(f"r{i}") for i, f in enumerate(flags)])
    stacked = counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(label).alias("reason"), F.col(f"r{i}").cast("bigint").alias("lines"))
                for i, (label, _) in enumerate(REASONS)
            ])
        ).alias("r")
    ).select("r.reason", "r.lines")
    return stacked.where(F.col("lines") > 0)
