"""Readers and writers for tables, CSV deliveries, the ledger and report outputs."""
