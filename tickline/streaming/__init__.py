"""Structured Streaming jobs: live statistics, archivers, continuous ingestion.

Each job has a ``start_*`` function that takes a streaming DataFrame, a
sink location and a checkpoint and returns the running query, and a
function of ``(spark, root)`` that runs the job over the tables under
``root`` to the end of its input and returns what it wrote.
"""
