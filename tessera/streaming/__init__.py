"""Structured Streaming jobs: notifications to topic messages, named
subscriptions, acknowledged processing, stream-side line counts, a running
time-of-day histogram and streaming model scoring.

Every query keeps its progress in its own checkpoint folder and writes through
an exactly-once sink (the file sink's commit log, or ``foreachBatch`` writes
into one new folder per batch attempt, read back one attempt per batch), so a
stopped or failed query resumes with nothing lost or counted twice.  Nothing
is ever deleted.  A batch counts as acknowledged once its
sink write is done and Spark has recorded the batch in the checkpoint's commit
log; a batch that fails before that is planned again from the same offsets.
"""
