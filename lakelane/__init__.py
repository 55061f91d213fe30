"""lakelane: taxi-trip lake and movie search jobs on Spark.

The package lands and catalogs trip files as their schemas drift, cleans and
enriches trips, rolls them up by pickup hour in batch, incrementally or as a
stream, generates repeatable synthetic trips, and loads JSON movie landings
into typed document, postings and statistics tables that answer ranked text
search, filters and facets.

Layout:

- ``functions``: column expressions (cleaning rule, calendar parts, exact
  money sums, tokens, hashed randomness, JSON field mapping).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``sources``: readers and writers (trip tables, landing folders, catalog,
  JSON arrays, CSV and Parquet sinks).
- ``plans``: whole jobs and the named queries built from them.
- ``streaming``: incremental intake with Structured Streaming.
"""

__version__ = "0.1.0"
