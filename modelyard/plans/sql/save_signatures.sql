WITH valid AS (SELECT * EXCLUDE (signature_state) FROM load_signatures WHERE signature_state = 'valid')
SELECT *, 'kept' AS origin FROM valid ANTI JOIN refreshed_models USING (area, model)
UNION ALL
SELECT source.*, TIMESTAMP '2026-03-01', if(valid.model IS NULL, 'inserted', 'updated')
FROM list_sources AS source
JOIN refreshed_models USING (area, model)
LEFT JOIN valid ON valid.area = source.area AND valid.model = source.model
