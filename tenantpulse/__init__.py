"""tenantpulse: tenant usage and churn analytics on Apache Spark.

The package turns the raw records of a multi-tenant SaaS platform (tenant
snapshots, change requests, job and company message streams, a clickstream of
CloudEvents, a dashboard job log, labelled training companies and a log of
scoring calls) into usage metrics, maintained tenant tables and churn scores.

Layout:

* ``sources``   - readers, decoders and sinks for every input and output format.
* ``functions`` - column expressions shared by many jobs (rules, encoders, dates).
* ``operators`` - DataFrame-to-DataFrame building blocks (visits, counters,
  tenant-table changes, profiling, models).
* ``plans``     - the end-to-end batch jobs, each a function of
  ``(spark, data_dir, **parameters)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over the message streams.
"""

__all__ = ["session"]
