"""Incremental jobs over files that keep arriving in a folder.

Each job is a Structured Streaming query whose progress (which files were
read, and any aggregation state) lives in a checkpoint folder in shared
storage, so a job stopped at any point, or an executor lost mid-batch,
resumes where it stopped without reading a file twice.
"""

from tessera.streaming.fire_calls import (
    daily_counts,
    ingest_prepared,
    run_until_caught_up,
    stored_counts,
    type_counts,
)

__all__ = ["daily_counts", "ingest_prepared", "run_until_caught_up", "stored_counts", "type_counts"]
