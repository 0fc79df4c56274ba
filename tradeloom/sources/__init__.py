"""Data sources and sinks: input tables with declared schemas, the output warehouse and scratch tables."""

from tradeloom.sources.inputs import Inputs, SchemaMismatch
from tradeloom.sources.scratch import materialize, scratch_scope, sized_lookup
from tradeloom.sources.warehouse import Table, Warehouse

__all__ = [
    "Inputs",
    "SchemaMismatch",
    "Table",
    "Warehouse",
    "materialize",
    "scratch_scope",
    "sized_lookup",
]
