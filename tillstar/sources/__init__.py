"""Reading the retail extract and relational databases."""

from tillstar.sources.tables import Sources, day_slice, read_table

__all__ = ["Sources", "day_slice", "read_table"]
