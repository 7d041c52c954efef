"""Hospital operations reporting on Apache Spark."""

from wardlens.session import build_session
from wardlens.sources.tables import Tables, open_tables
from wardlens.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session", "open_tables"]
