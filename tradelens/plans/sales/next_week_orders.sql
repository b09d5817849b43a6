SELECT * FROM order_totals WHERE order_date - DATE '2014-01-01' BETWEEN 1 AND 7
