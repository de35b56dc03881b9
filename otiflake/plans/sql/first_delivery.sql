SELECT * FROM first_delivery
