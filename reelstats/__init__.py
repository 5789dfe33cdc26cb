"""reelstats: movie-ratings analytics as composable Spark DataFrame functions.

The package reads a ratings fact table, a movie catalogue and a user table
(as Parquet tables or as ``::``-delimited text), profiles and cleans them,
and computes per-movie statistics, per-user favourites, demographic
breakdowns, sketches, a bias model and streaming versions of the main
reports.  Every transform takes and returns DataFrames and leaves the
physical plan to Catalyst.

Layout:
    sources/    readers for Parquet tables and delimited text, Parquet sinks
    functions/  column expressions (strict integer parsing, decoding, ...)
    operators/  DataFrame -> DataFrame transforms, one module per topic
    plans/      ready-made jobs of (spark, data_dir) and the batch pipeline
    streaming/  Structured Streaming versions of the cleaning and reports
"""

__version__ = "0.1.0"
