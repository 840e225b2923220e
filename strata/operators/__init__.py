"""Relational building blocks: latest state, skew-safe joins and aggregates, graphs, top-k, vectors."""
