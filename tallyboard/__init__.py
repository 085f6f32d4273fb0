"""Sales-performance analytics on Apache Spark."""

from tallyboard.sources.store import Folders, Store

__all__ = ["Folders", "Store"]
