WITH RECURSIVE kinds (kind, input_kind) AS (VALUES (1, NULL), (2, 1), (3, 2), (4, 3), (5, 3), (6, 3), (7, 2), (8, 2)),
expected AS (
    SELECT area, kind, input_kind, modified_at
    FROM (SELECT DISTINCT area FROM latest_artifacts) CROSS JOIN kinds LEFT JOIN latest_artifacts USING (area, kind)
),
rated AS (
    SELECT *, if(modified_at IS NULL, 'missing', 'fresh') AS status FROM expected WHERE kind = 1
    UNION ALL
    SELECT expected.*, CASE
        WHEN expected.modified_at IS NULL THEN 'missing'
        WHEN rated.status != 'fresh' OR rated.modified_at > expected.modified_at THEN 'outdated'
        ELSE 'fresh'
    END
    FROM expected JOIN rated ON rated.area = expected.area AND rated.kind = expected.input_kind
)
SELECT * FROM rated
