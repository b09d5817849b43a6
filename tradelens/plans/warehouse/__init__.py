"""Warehouse load and audit jobs for the order tables, dimensions and order fact table."""
