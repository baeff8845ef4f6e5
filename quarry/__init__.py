"""quarry: text, log, receipt, forum, graph, music, statistics and learning jobs on Spark.

Every job is a function from DataFrames to a lazy DataFrame (in ``quarry.operators``),
wrapped by a job of ``(spark, base)`` in ``quarry.plans`` that reads the raw tables of a
folder and applies the defaults. Planning and execution are left to Spark.
"""

__all__ = ["operators", "plans", "sources", "functions", "streaming", "session"]
