"""vitrine: Spark jobs for an online shop's catalog, carts, orders and accounts.

Every job is a function from DataFrames (or a folder of Parquet tables) to
DataFrames.  Jobs answer for all products, carts, orders or forms at once and
leave physical planning to Spark: scans are pruned and filtered at the source,
small fixed tables are broadcast behind a size check, and order-dependent work
is split into many independent groups so that no single key lands in one task.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
