"""DataFrame operators over the ledger tables: configs, trace, receipts, logs, landed rows."""
