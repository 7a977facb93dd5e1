"""Retail analytics on Spark: star schema ETL, forecasts, association rules, segments and reports.

``tillwise.plans`` contains the runnable jobs. They are composed of the DataFrame transformations in
``tillwise.operators``, the column expressions in ``tillwise.functions``, the readers and writers in
``tillwise.sources`` and the Structured Streaming jobs in ``tillwise.streaming``.
"""

__version__ = "0.1.0"
