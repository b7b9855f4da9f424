"""Streaming jobs that update tables with exactly-once semantics and never drop late data.

Badge readers can deliver punches days late, so no watermark is safe. Bounded state, such as one row
per badge, is kept in Spark's state store. State that grows with history is kept in date-partitioned
warehouse tables, and each micro-batch reads and rewrites only the affected dates.

Each job returns a configured `DataStreamWriter`. Set a trigger and call `start()` to run it.
"""
