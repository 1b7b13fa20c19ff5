"""hazardlake: weather, river and natural-hazard feed analytics on Spark.

The package turns landed feed payloads (framed text, header-named text, JSON,
XML, HTML and task logs) into typed tables, keeps them current with
repeatable upserts, derives marts (forecast comparisons, same-day climate
history, regional rainfall, river flood risk, yearly disaster counts) and
detects new or lifted warnings with Structured Streaming.

Layout:

* ``sources``    reading tables and payloads, parsing feed formats
* ``functions``  column expressions (times, coordinates, codes, text)
* ``operators``  DataFrame operators (filters, joins, aggregates, table upkeep)
* ``plans``      the feed ingest jobs and marts built from the operators
* ``streaming``  Structured Streaming alert and revision jobs
"""

__version__ = "0.1.0"
