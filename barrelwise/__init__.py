"""Energy-market analytics on Spark.

Landed price rows, raw source payloads, weekly supply/demand balances and
infrastructure assets become typed tables, reports and a rated 0-100 signal per
commodity.  Every operator is a ``DataFrame -> DataFrame`` transformation over
all series at once; the ``jobs`` package wires them to the tables of a folder.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
