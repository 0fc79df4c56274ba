"""Batch jobs, grouped by subject area.

Each module contains DataFrame transformations and the entry points that read the input tables and apply
them. A ``.sql`` file next to a module defines the result of the job of the same name in plain SQL.
"""
