"""Structured Streaming jobs.

Each job takes streaming DataFrames and a ``folder`` for its outputs and checkpoint. By default it
processes all available data and stops; the next run resumes from the checkpoint. If ``every`` is set
to a trigger interval, such as ``"1 minute"``, it keeps running in the background.

Device data can arrive up to a week late and with clock skew, and none of it may be dropped, so no job
sets a watermark. Small state (per sensor, customer or window) is kept in Spark's state store. State
that grows with the row count is kept in tables partitioned by day, and a micro-batch reads only the
partitions it affects. Writes are append-only: each batch appends its changes, and the ``read``
method of the object that a job returns resolves them to the current rows.
"""
