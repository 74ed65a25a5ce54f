SELECT DISTINCT ON (usage_id) *, coalesce(strftime(used_at, '%Y-%m'), 'unknown') AS usage_month
FROM route_usage
ORDER BY received_at, passengers, amount, route_id, card_id, used_at
