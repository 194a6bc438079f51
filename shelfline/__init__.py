"""Inventory and procurement analytics on Apache Spark."""

from shelfline.functions.dates import Period
from shelfline.session import build_session
from shelfline.sources.tables import Tables

__all__ = ["Period", "Tables", "build_session"]
