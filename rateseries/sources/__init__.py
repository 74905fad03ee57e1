"""Readers with declared schemas, and the sinks the jobs write to."""

from rateseries.sources.store import ObservationStore
from rateseries.sources.tables import Tables

__all__ = ["ObservationStore", "Tables"]
