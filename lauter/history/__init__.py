"""Change detection and incremental table updates from successive full snapshots."""
