WITH states AS (
    SELECT DISTINCT ON (route_id, changed_at) *, [route_name, service_type, operator_name, route_status] AS state
    FROM route_changes
    WHERE route_id IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY change_id DESC
),
opening AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY route_id ORDER BY changed_at)
)
SELECT
    route_id, (row_number() OVER in_order)::INT AS version_no, change_id, route_name, service_type, operator_name,
    route_status, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM opening
WINDOW in_order AS (PARTITION BY route_id ORDER BY changed_at)
