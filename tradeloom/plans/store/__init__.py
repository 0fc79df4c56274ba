"""The versioned trade store: purges, merges of landed versions, and history queries."""
