SELECT
    usage_month,
    version_no IS NOT NULL AS matched,
    operator_name,
    service_type,
    count(*) AS n_payments,
    count(DISTINCT card_id) AS n_cards,
    sum(coalesce(passengers, 0))::BIGINT AS total_passengers,
    sum(coalesce(amount, 0))::DECIMAL(28, 4) AS total_amount
FROM load_append_only AS payments
LEFT JOIN load_scd2 AS versions
    ON versions.route_id = payments.route_id AND valid_from <= used_at AND (valid_to IS NULL OR valid_to > used_at)
GROUP BY ALL
