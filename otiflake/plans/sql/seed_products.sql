SELECT sku, product_name, product_category, uom FROM product_master
