SELECT * FROM invoice_lines WHERE unit_price IS NULL OR quantity <> 0 AND unit_price <> 0
