"""Job entry points.

A job is a function that takes a SparkSession and a source directory and returns a DataFrame. Any
other parameters are keyword arguments with defaults. Jobs that write output accept `out_dir`, which
defaults to a new directory under `spark.checkpoint.dir`. Rerunning a job with the same `out_dir`
overwrites its results or, for an incremental job, resumes from where it stopped.

A streaming job processes the available data and exits, unless a trigger `interval` is set to keep
it running. `max_files` limits the size of each micro-batch.

Where a result can be expressed in plain SQL, `sql/<job>.sql` provides a DuckDB reference query that
the tests compare the job's output against.
"""

from __future__ import annotations

from datetime import UTC, datetime

# Default reference time for jobs that timestamp rows or compute their age. It is fixed so that
# reruns are reproducible; the CLI passes the current time instead.
AS_OF = datetime(2025, 4, 8, tzinfo=UTC)
