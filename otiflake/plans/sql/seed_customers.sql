SELECT customer_code, customer_name, customer_segment, country, region FROM customer_master
