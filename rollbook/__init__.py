"""Rollbook: reports, checks, bulk changes and analytics for course-enrollment data on Spark."""

from rollbook.model import Database
from rollbook.session import build_session
from rollbook.sources.parquet import read_database
from rollbook.sources.store import Store, open_database

__all__ = ["Database", "Store", "build_session", "open_database", "read_database"]
