"""Spark-native analytics for geolocated lightning-strike events.

The package validates and de-duplicates raw strike feeds, stores strikes in
year-partitioned Parquet, assigns each strike to a state polygon with a grid
join, maintains an enriched master table and a daily per-state summary, and
answers the time, state and intensity queries behind a map dashboard.

Layout:

* ``functions``  -- column expressions (number and time grammars, geometry).
* ``sources``    -- table readers, CSV body scanning, sinks and versioned tables.
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``plans``      -- composed jobs (ingest, state assignment, refresh, reports).
* ``streaming``  -- Structured Streaming wrappers around the batch ingest.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
