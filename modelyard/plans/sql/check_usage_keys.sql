WITH payments AS (
    SELECT
        route_id,
        usage_id,
        count(*) AS n_copies,
        count(DISTINCT (card_id, used_at, passengers, amount)) AS n_variants
    FROM route_usage
    GROUP BY ALL
)
SELECT
    route_id,
    sum(n_copies)::BIGINT AS n_rows,
    count(*) AS n_ids,
    count(*) FILTER (n_copies > 1) AS n_duplicated_ids,
    count(*) FILTER (n_variants > 1) AS n_conflicting_ids,
    route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM route_changes WHERE route_id IS NOT NULL)
        AS is_orphan
FROM payments
GROUP BY route_id
