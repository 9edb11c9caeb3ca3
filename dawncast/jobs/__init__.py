"""Batch jobs. Each reads tables from a :class:`~dawncast.sources.store.Store`, writes its own, and can be rerun."""
