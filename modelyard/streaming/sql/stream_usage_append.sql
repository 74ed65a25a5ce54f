SELECT
    usage_month,
    route_id,
    count(*) AS n_payments,
    count(*) FILTER (epoch_us(received_at) - epoch_us(used_at) > 86400000000) AS n_late,
    sum(coalesce(passengers, 0))::BIGINT AS total_passengers,
    sum(coalesce(amount, 0))::DECIMAL(28, 4) AS total_amount
FROM load_append_only
GROUP BY ALL
