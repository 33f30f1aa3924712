"""Run ledger, audit tables and run history reports."""
