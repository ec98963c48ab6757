"""Running a stream job to the end of its input, for backfills and checks.

A job normally runs until stopped. Started with the ``availableNow``
trigger it processes everything that is there, in as many micro-batches as
its source limits allow, and then stops; with the same checkpoint a later
run resumes where the previous one stopped.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, and raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
