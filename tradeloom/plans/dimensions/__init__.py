"""Dimension lookups for trades: members, books, management units and exchange rates."""
