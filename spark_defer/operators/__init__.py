"""DataFrame operators: validation, emissions, pending sets, coalescing, stores, merges."""
