SELECT run_date, origin_country, origin_city, dest_country, dest_city, variants, shipments FROM (
  SELECT run_date, origin_country, origin_city, dest_country, dest_city,
         count(DISTINCT (origin_region, dest_region, distance_km)) AS variants,
         count(DISTINCT shipment_id) AS shipments
  FROM stg_shipments GROUP BY run_date, origin_country, origin_city, dest_country, dest_city
) WHERE variants > 1
