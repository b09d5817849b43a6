"""Structured Streaming jobs that update warehouse tables incrementally.

Each ``maintain_*`` or ``append_*`` function takes streaming DataFrames and a warehouse and returns a writer. The
caller sets a trigger on it and passes it to :func:`tradelens.streaming.running.start`. Checkpoints are
stored in the warehouse, so restarting a job on the same warehouse preserves exactly-once processing.
No job uses a watermark, because business records must be processed however late they arrive.

The ``stream_*`` functions replay an extract through a job and return the resulting table. Pass the
``warehouse_dir`` of an interrupted run to resume from its checkpoint.
"""
