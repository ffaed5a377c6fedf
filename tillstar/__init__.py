"""tillstar: a retail sales warehouse built as Spark DataFrame transforms.

Raw order headers, order lines, products and sales channels become staged
sales lines and daily channel performance, then a star schema with a
calendar, a product dimension, a type 2 channel dimension and a sales fact.
Every transform takes and returns DataFrames; the jobs in ``tillstar.plans``
compose them and write Parquet tables that are safe to reload for one day or a
whole range of days.
"""

from tillstar.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
