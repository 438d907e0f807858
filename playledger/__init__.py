"""Playledger: a warehouse and analytics library for digital game sales, written for PySpark."""

from playledger.plans.guarded import GuardedStore
from playledger.session import build_session
from playledger.sources.store import TableStore
from playledger.sources.tables import read_star, read_table
from playledger.star import Star

__all__ = [
    "GuardedStore",
    "Star",
    "TableStore",
    "build_session",
    "read_star",
    "read_table",
]
__version__ = "0.1.0"
