"""Output storage: working folders, file sinks and incrementally updated tables."""
