SELECT order_year, cells[1] AS airline_novelties, cells[2] AS clothing, cells[3] AS computing_novelties,
       cells[4] AS furry_footwear, cells[5] AS mugs, cells[6] AS novelty_items,
       cells[7] AS packaging_materials, cells[8] AS toys, cells[9] AS t_shirts, cells[10] AS usb_novelties
FROM overall_cells
