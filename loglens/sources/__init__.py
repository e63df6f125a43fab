"""Readers with declared schemas, the batch-committed table store, and sinks."""
