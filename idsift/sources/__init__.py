"""Readers and writers for the identity-graph tables."""

from idsift.sources.tables import (
    edges_by_position,
    read_edges,
    read_neighbours,
    read_table,
    table_path,
)
from idsift.sources.text import read_csv, write_csv

__all__ = [
    "edges_by_position",
    "read_csv",
    "read_edges",
    "read_neighbours",
    "read_table",
    "table_path",
    "write_csv",
]
