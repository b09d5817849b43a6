"""Main text extraction from web pages. ``main_text`` contains the Spark jobs, and the other modules support them."""
