"""Resolve the six multiplier grids over the product hierarchy, then validate and publish them."""
