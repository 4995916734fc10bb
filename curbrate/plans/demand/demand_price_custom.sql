-- uses: demand_price_by_lot
SELECT lot_id, t, price AS standard_price,
    greatest(5, least(20,
        10 + (occ_max::DOUBLE - occ_min) / if(cap = 0, 1, cap) + special_max)) AS custom_price
FROM demand_price_by_lot
