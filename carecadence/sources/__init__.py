"""Declared-schema readers for the service's tables and writers for its sinks."""

from carecadence.sources.tables import Tables

__all__ = ["Tables"]
