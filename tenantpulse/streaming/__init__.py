"""Structured Streaming jobs over the job, company-profile and click streams.

Every job reads its stream with a checkpoint under its output folder, so a
stopped job resumes where it left off when started again with the same
folder. Redelivered records are dropped with ``dropDuplicatesWithinWatermark``
on the record key, watermarked on the stream's arrival time (copies of a
record share it). State that outlives a micro-batch is either Spark's state
store or a table versioned by batch id: batch ``n`` reads version ``n`` and
writes version ``n + 1``, so a replayed batch rewrites the same version.
"""
