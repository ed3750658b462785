"""Layered retail-sales lakehouse on Spark.

Orders and order lines land as raw text (bronze), are typed and enriched
(silver) and joined into a line-level fact table (gold).  Quality gates after
bronze and silver log their rule results and decide whether the next layer
may load.  Loads are full rebuilds or incremental refreshes of recent months.
"""

__version__ = "0.1.0"
