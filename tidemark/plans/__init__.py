"""Warehouse models and analyses, each a function of a ``Warehouse``.

Importing this package registers every model with ``Warehouse.table``.
"""

from tidemark.plans import (
    bridges, dimensions, field_sales, history, performance, quality, reports,
    sales, star, visits, warehouse,
)
from tidemark.plans.warehouse import MODELS, Warehouse, WarehouseConfig

__all__ = [
    "MODELS", "Warehouse", "WarehouseConfig", "bridges", "dimensions", "field_sales", "history",
    "performance", "quality", "reports", "sales", "star", "visits",
    "warehouse",
]
