"""Data sources and storage: input readers, shard directories and warehouse tables."""
