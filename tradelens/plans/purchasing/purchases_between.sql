SELECT * FROM purchase_order_lines WHERE year(order_date) = 2016
