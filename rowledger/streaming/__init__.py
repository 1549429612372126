"""Structured Streaming jobs over the ledger tables: windows, sessions, upserts."""
