"""Bestiary: a bronze, silver and gold warehouse for a creature catalogue, built on Spark."""

from bestiary.session import build_session
from bestiary.sources.folder import TableFolder
from bestiary.sources.warehouse import Warehouse

__all__ = ["TableFolder", "Warehouse", "build_session"]
