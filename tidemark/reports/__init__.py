"""Read-only checks and summaries of the feeds, the replica and the object store."""
