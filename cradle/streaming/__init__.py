"""Structured Streaming versions of the incremental jobs.

* :mod:`cradle.streaming.sources` -- reading a stored table as a stream.
* :mod:`cradle.streaming.upsert`  -- keep the highest version per key, surviving restarts.
* :mod:`cradle.streaming.counts`  -- Naive Bayes counts with retraction of superseded revisions.
* :mod:`cradle.streaming.jobs`    -- the streaming jobs over named tables.

Every sink is idempotent per micro-batch (a batch's output folder is
replaced when the batch is replayed after a failure), and progress lives in
a checkpoint folder, so a stopped query resumes without loss or duplicates.
"""
