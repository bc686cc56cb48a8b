SELECT line_id, shop, id, ean, brand, size, price, description, replace(product, 'PNEUMATICO' || chr(160), '') AS product
FROM {{parsed_offers}}
