"""Sales order reports: items, totals, rankings, pivots and exports."""
