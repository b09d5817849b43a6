"""Data sources and storage: the source extract, warehouse tables, views and scratch space."""
