"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory, which also holds its checkpoint, and
returns its active queries. When restarted on the same directory, it resumes with exactly-once
semantics. By default a job processes all available data and stops; pass a trigger such as
``trigger={"processingTime": "1 minute"}`` to keep it running.

Jobs do not drop late data by default, so state grows with the number of events. If first deliveries
are out of order by at most a known delay, set a watermark on the feed's ``arrived_at`` column to
evict older state.
"""
