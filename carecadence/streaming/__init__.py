"""Structured Streaming jobs over arriving ledger, observation, log and attempt files."""
