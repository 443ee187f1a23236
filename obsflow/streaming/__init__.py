"""Streaming jobs.

Each job returns a ``DataStreamWriter``. The caller either sets a checkpoint location and trigger or
passes the writer to :func:`obsflow.streaming.running.run_available_now`.

No job uses a watermark, because readings can arrive days late and keys must be retained indefinitely.
Inherently small state is kept in Spark's state store. State that grows with the readings is kept in
a table, from which each micro-batch reads only the affected dates. Every micro-batch is idempotent,
so restarts are safe.
"""
