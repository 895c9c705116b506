"""Planar geometry as Spark column expressions, in integer micro-degrees.

Points are ``(x, y)`` with x = longitude and y = latitude, both times
1,000,000 as exact 64-bit integers. Polygon edges are structs
``(x1, y1, x2, y2)``. The containment test is the even-odd ray-crossing rule
with the exact integer cross product, so points on an edge or vertex are
detected exactly; distances are computed in doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000

POINT_TYPE = "struct<x:bigint,y:bigint>"
MULTIPOLYGON_TYPE = f"array<array<array<{POINT_TYPE}>>>"
EDGE_TYPE = "struct<x1:bigint,y1:bigint,x2:bigint,y2:bigint>"

# Characters that may follow the POLYGON / MULTIPOLYGON keyword.
_WKT_BODY_CHARS = "^[0-9eE+\\-.\\s,()]*$"


def degrees_to_micro(text_or_decimal: Column) -> Column:
    """Exact micro-degrees from six-place decimal text or a decimal column."""
    return (text_or_decimal.try_cast("decimal(20,6)") * F.lit(MICRO)).try_cast("bigint")


def wkt_to_multipolygon(wkt: Column) -> Column:
    """Parse POLYGON or MULTIPOLYGON WKT into polygons of rings of micro-degree points.

    A POLYGON becomes a one-polygon list. Rings keep their written order and
    closing point. Null or unparsable text gives null.
    """
    kind = F.upper(F.regexp_extract(wkt, "^\\s*([A-Za-z]+)", 1))
    body = F.regexp_replace(wkt, "^\\s*[A-Za-z]+\\s*", "")
    opens = F.length(body) - F.length(F.replace(body, F.lit("("), F.lit("")))
    closes = F.length(body) - F.length(F.replace(body, F.lit(")"), F.lit("")))
    shape_ok = (
        (((kind == "POLYGON") & body.rlike("^\\(\\s*\\(")) | ((kind == "MULTIPOLYGON") & body.rlike("^\\(\\s*\\(\\s*\\(")))
        & body.rlike(_WKT_BODY_CHARS)
        & (opens == closes)
    )
    multi_body = F.when(kind == "POLYGON", F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
    inner = F.regexp_replace(multi_body, "^\\s*\\(\\s*\\(\\s*\\(\\s*|\\s*\\)\\s*\\)\\s*\\)\\s*$", "")
    polys = F.split(inner, "\\s*\\)\\s*\\)\\s*,\\s*\\(\\s*\\(\\s*")
    parsed = F.transform(
        polys,
        lambda poly: F.transform(
            F.split(poly, "\\s*\\)\\s*,\\s*\\(\\s*"),
            lambda ring: F.transform(
                F.split(F.trim(ring), "\\s*,\\s*"),
                lambda pt: F.struct(
                    F.when(F.size(F.split(F.trim(pt), "\\s+")) == 2,
                           degrees_to_micro(F.get(F.split(F.trim(pt), "\\s+"), 0))).alias("x"),
                    degrees_to_micro(F.get(F.split(F.trim(pt), "\\s+"), 1)).alias("y"),
                ),
            ),
        ),
    )
    any_null = F.exists(
        parsed,
        lambda poly: F.exists(
            poly, lambda ring: F.exists(ring, lambda p: p["x"].isNull() | p["y"].isNull())
        ),
    )
    return F.when(shape_ok & ~any_null, parsed).cast(MULTIPOLYGON_TYPE)


def cross(e: Column, x: Column, y: Column) -> Column:
    """Exact cross product of the edge direction with the vector from its start to (x, y)."""
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def crosses_ray(e: Column, x: Column, y: Column) -> Column:
    """True when the edge crosses the horizontal ray from (x, y) towards +x."""
    return ((e["y1"] > y) != (e["y2"] > y)) & ((cross(e, x, y) > 0) == (e["y2"] > e["y1"]))


def on_edge(e: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on the closed edge segment."""
    return (
        (cross(e, x, y) == 0)
        & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
    )


def strictly_inside(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd containment over every ring's edges; false on an edge or vertex."""
    crossings = F.size(F.filter(edges, lambda e: crosses_ray(e, x, y)))
    touching = F.exists(edges, lambda e: on_edge(e, x, y))
    return ((crossings % 2) == 1) & ~touching


def segment_dist2(e: Column, x: Column, y: Column) -> Column:
    """Squared planar distance, in micro-degrees squared, from (x, y) to the edge."""
    dx = (e["x2"] - e["x1"]).cast("double")
    dy = (e["y2"] - e["y1"]).cast("double")
    px = (x - e["x1"]).cast("double")
    py = (y - e["y1"]).cast("double")
    qx = (x - e["x2"]).cast("double")
    qy = (y - e["y2"]).cast("double")
    len2 = dx * dx + dy * dy
    dot = px * dx + py * dy
    c = cross(e, x, y).cast("double")
    return (
        F.when((len2 == 0) | (dot <= 0), px * px + py * py)
        .when(dot >= len2, qx * qx + qy * qy)
        .otherwise(c * c / len2)
    )


def min_dist2(edges: Column, x: Column, y: Column) -> Column:
    """Least squared distance from (x, y) to any edge of the list."""
    return F.aggregate(
        edges,
        F.lit(float("inf")),
        lambda acc, e: F.least(acc, segment_dist2(e, x, y)),
    )


def dist2_to_degrees(d2: Column) -> Column:
    """Convert a squared micro-degree distance into degrees."""
    return F.sqrt(d2) / F.lit(float(MICRO))
