SELECT *, if(year(order_date) < 2015, 1, 2) AS load_run FROM order_totals
