"""Reusable DataFrame operators: schemas, readers, top-k, row numbering, versions, graphs."""
