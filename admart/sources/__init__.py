"""Readers and writers: raw tables, landing CSV files, staging and facts."""

from admart.sources.tables import RawReports
from admart.sources.store import FactStore

__all__ = ["FactStore", "RawReports"]
