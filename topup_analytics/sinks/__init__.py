"""Outputs that survive reruns and replays: versioned tables, relational, key-value, positions, topics."""
