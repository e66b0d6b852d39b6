"""Retail inventory analytics on Spark.

Sources (``stockpile.sources``), column functions (``stockpile.functions``),
DataFrame operators (``stockpile.operators``), sinks (``stockpile.sinks``),
streaming jobs (``stockpile.streaming``) and end-to-end plans
(``stockpile.plans``); ``stockpile.jobs`` names one job per use case over a
folder of source tables.
"""

__version__ = "0.1.0"
