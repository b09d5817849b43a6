"""Reports, warehouse loads and streaming jobs for a wholesaler's trading data."""

__version__ = "0.1.0"
