-- uses: clean_readings
SELECT lot_id, isodow(ts)::INTEGER AS day_of_week, hour(ts)::INTEGER AS hour_of_day,
    count(*) AS readings, avg(utilization) AS mean_utilization,
    median(utilization) AS median_utilization, avg(queue_length) AS mean_queue,
    avg(traffic) AS mean_traffic
FROM clean_readings
GROUP BY lot_id, day_of_week, hour_of_day
