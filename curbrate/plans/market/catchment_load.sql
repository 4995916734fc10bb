-- uses: demand_price_by_lot, lot_weights
WITH peaks AS (
    SELECT lot_id, t, cap, greatest(0, least(occ_max, cap)) AS peak
    FROM demand_price_by_lot
    WHERE cap > 0
), sums AS (
    SELECT own.lot_id, own.t, own.cap, own.peak,
        own.cap + coalesce(sum(n.weight * rival.cap), 0) AS spaces,
        own.peak + coalesce(sum(n.weight * rival.peak), 0) AS vehicles
    FROM peaks own
    LEFT JOIN lot_weights n ON n.lot_id = own.lot_id
    LEFT JOIN peaks rival ON rival.lot_id = n.neighbour_id AND rival.t = own.t
    GROUP BY own.lot_id, own.t, own.cap, own.peak
)
SELECT lot_id, t, peak / cap AS peak_utilization, vehicles / spaces AS catchment_utilization,
    cap / spaces AS space_share
FROM sums
