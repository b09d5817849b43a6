SELECT * FROM stock_movements
