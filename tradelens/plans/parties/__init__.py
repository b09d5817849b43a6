"""Customers, suppliers, their contacts and their cities."""
