"""Supplier purchases and their JSON purchase documents."""
