"""crewline: versioned airline crew tables reduced to a current, audited roster on Spark.

The package is organised as plain functions from DataFrames to DataFrames:

* ``crewline.functions``  column expressions (version order, hour parsing, labels, list tests)
* ``crewline.operators``  general table operators (column shaping, version reduction, null-safe joins)
* ``crewline.sources``    reading sources over ranges, and versioned catalog tables as targets
* ``crewline.plans``      the roster rules and stages, audits, reports and loads built from the operators
* ``crewline.streaming``  the assignment reduction and the incremental load fed by Structured Streaming
* ``crewline.jobs``       ready-made jobs of ``(spark, data_dir)`` over a folder of Parquet tables
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
