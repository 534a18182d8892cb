"""Antenatal-care reminder analytics on Spark.

The package finds pregnant mothers due a visit reminder in flattened health
records, builds the messages, resolves gateway outcomes and keeps the send
ledger and outreach reports, all as DataFrame jobs.
"""

from carecadence.settings import RunSettings

__all__ = ["RunSettings"]
