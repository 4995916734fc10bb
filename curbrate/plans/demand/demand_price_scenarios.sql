-- uses: demand_price_by_lot, finite_settings
WITH repriced AS (
    SELECT setting_id, lot_id, base_price,
        occupancy_weight * (occ_max::DOUBLE + occ_min) / 2 / if(cap = 0, 1, cap)
            + (queue_weight * queue_sum + traffic_weight * traffic_sum + vweight_sum) / queue_count
            + special_weight * special_max AS demand,
        greatest(base_price / 2,
            least(base_price * 2, base_price * (1 + sensitivity * demand / 10))) AS p
    FROM demand_price_by_lot, finite_settings
)
SELECT setting_id, lot_id, count(*) AS priced_days, avg(p) AS mean_price, min(p) AS min_price,
    max(p) AS max_price,
    count(*) FILTER (least(abs(p - base_price / 2), abs(p - base_price * 2)) <= 1e-9) AS bound_days
FROM repriced
GROUP BY setting_id, lot_id
