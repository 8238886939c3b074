"""widewright: batch analytics on Spark for credit-agreement and shop data.

The library turns Parquet and CSV extracts into checked, analysis-ready
tables: a wide agreement table built from a chain of left joins where the
earlier copy of a clashing column wins, reports and reshapes over receipts
and orders, single-pass data-quality rules, role-history merges, a parsed
risk-reason feed, streaming maintenance of the same results, and the file
sources and sinks around them.

Every transform is a function from DataFrames to a DataFrame so Catalyst can
plan the whole job; jobs in :mod:`widewright.plans` take the folder holding
the input tables and return a DataFrame.
"""

__version__ = "0.1.0"
