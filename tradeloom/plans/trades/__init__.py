"""Stage landed trades: normalise codes, assign product, channel and grid rule, and apply the staging schema."""
