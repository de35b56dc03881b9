SELECT * FROM f_order_lines
