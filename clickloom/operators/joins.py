"""Join helpers that keep dimension lookups from shuffling the event side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every executor; beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    A larger dimension is returned unchanged so the planner picks a shuffle join
    (adaptive execution still splits skewed keys there).
    """
    if dim.isStreaming:
        return dim
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def catalog_categories(catalog: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(lookup_sku, catalog_category) from the product catalog, size-checked for broadcast."""
    dim = catalog.select(F.col("product_id").alias("lookup_sku"), F.col("category_id").alias("catalog_category"))
    return bounded_broadcast(dim, max_rows)
