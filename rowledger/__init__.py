"""rowledger: partitioned numbered-row sources and row-tracing sinks for Spark.

The package generates deterministic numbered rows (batch, micro-batch and paced
continuous streams), writes any DataFrame through a diagnostic sink that records
the job, epoch, writer partition and attempt of every row together with
commit/abort receipts, and audits those trace, receipt, checkpoint-log and
landed-row tables with ordinary Spark SQL.
"""

__version__ = "0.1.0"
