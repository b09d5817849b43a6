"""Order fulfilment jobs: invoices, deliveries, backorders and the invoice archive."""
