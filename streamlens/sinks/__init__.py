"""Sinks: a payload step per target and thin writers (files, console, topics, JDBC,
key-value hash, search index, wide-column store, per-task caller writers)."""
