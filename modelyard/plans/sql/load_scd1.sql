SELECT DISTINCT ON (route_id)
    route_id, change_id, changed_at, route_name, service_type, operator_name, route_status, note
FROM route_changes
WHERE route_id IS NOT NULL AND changed_at IS NOT NULL
ORDER BY changed_at DESC, change_id DESC
