"""Reusable DataFrame operators: filters, lookup joins, aggregates, roster
alignment, ledger posting, as-of pricing and table sinks."""
