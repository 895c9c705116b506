"""Plain-Python statement of the ingest rules, used as a brute-force check.

Each function handles one feed line at a time with the standard library, so
it is slow but easy to read; the Spark operators must agree with it on every
line of the test tables.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

_FLOAT = re.compile(
    r"[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?|inf|infinity|nan)\Z",
    re.IGNORECASE | re.ASCII,
)
_INT = re.compile(r"[+-]?\d(?:_?\d)*\Z", re.ASCII)
_ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:.(\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{3}|\d{6}))?)?)?"
    r"(?:([+-])(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{6}))?)?|(Z))?)?\Z",
    re.ASCII | re.DOTALL,
)
BOX = (6.5, 35.5, 68.0, 97.5)


def py_float(text):
    if text is None:
        return None
    s = text.strip()
    return float(s) if _FLOAT.match(s) else None


def py_int64(text):
    if text is None:
        return None
    s = text.strip()
    digits = s.lstrip("+-").replace("_", "").lstrip("0")
    if not _INT.match(s) or len(digits) > 19:
        return None
    v = int(digits or "0") * (-1 if s[0] == "-" else 1)
    return v if -(2**63) <= v < 2**63 else None


def round_places(v: float, places: int):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    return Decimal(repr(v)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def parse_time(text):
    if text is None:
        return None
    m = _ISO.match(text)
    if not m:
        return None
    g = [x or "" for x in m.groups()]
    try:
        frac = int(g[6].ljust(6, "0")) if g[6] else 0
        sign = -1 if g[7] == "-" else 1
        off = dt.timedelta(hours=int(g[8] or 0), minutes=int(g[9] or 0), seconds=int(g[10] or 0),
                           microseconds=int(g[11] or 0)) * sign
        tz = dt.timezone(off)
        local = dt.datetime(int(g[0]), int(g[1]), int(g[2]), int(g[3] or 0), int(g[4] or 0), int(g[5] or 0), frac, tzinfo=tz)
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc)


def radiance_status(text) -> str:
    v = py_float(text)
    if v is None or math.isnan(v):
        return "invalid"
    if v < 0:
        return "negative"
    r = round_places(v, 4)
    if r is None or r >= 1_000_000:
        return "invalid"
    return "ok"


def errors(row) -> str | None:
    """Ordered rejection reasons of one feed line (a dict of its text fields)."""
    lat, lon = py_float(row["latitude"]), py_float(row["longitude"])
    if lat is None or lon is None:
        return "invalid lat/lon"
    msgs = []
    if math.isnan(lat) or not (BOX[0] <= lat <= BOX[1]):
        msgs.append(f"latitude {lat!r} outside India bounds")
    if math.isnan(lon) or not (BOX[2] <= lon <= BOX[3]):
        msgs.append(f"longitude {lon!r} outside India bounds")
    if py_int64(row["event_id"]) is None:
        return "; ".join(msgs + ["invalid event_id"])
    status = radiance_status(row["radiance"])
    if status == "negative":
        msgs.append("radiance cannot be negative")
    if status == "invalid":
        return "; ".join(msgs + ["invalid radiance"])
    flash = (row["flash_type"] or "").strip().upper()
    if flash not in ("CG", "IC", "CC"):
        msgs.append(f"invalid flash_type: {flash}")
    q = (row["quality_flag"] or "").strip()
    if q not in ("0", "1", "2"):
        msgs.append(f"invalid quality_flag: {q}")
    if parse_time(row["timestamp"]) is None:
        msgs.append("invalid timestamp format")
    return "; ".join(msgs) or None


def outcomes(feed_rows, stored_ids) -> list[tuple[str, int, str]]:
    """(source_file, line_no, outcome) for every feed row, loading in arrival order."""
    order = sorted(range(len(feed_rows)), key=lambda i: (
        feed_rows[i]["received_at"], feed_rows[i]["source_file"], feed_rows[i]["line_no"]))
    seen = set(stored_ids)
    out = []
    for i in order:
        r = feed_rows[i]
        if errors(r) is not None:
            out.append((r["source_file"], r["line_no"], "rejected"))
            continue
        eid = py_int64(r["event_id"])
        if eid in seen:
            out.append((r["source_file"], r["line_no"], "duplicate"))
        else:
            seen.add(eid)
            out.append((r["source_file"], r["line_no"], "inserted"))
    return out
