"""Structured Streaming versions of the cleaning and the main reports.

Sources are file streams (Parquet or the raw-line table); every query keeps
its progress in a checkpoint folder, so a stopped query resumes where it
left off.  Appending sinks are Parquet file sinks, which commit each batch
exactly once; maintained results are snapshot tables written from
``foreachBatch``.
"""
