SELECT * FROM d_carriers
