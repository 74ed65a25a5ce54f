WITH outcomes AS (
    SELECT area, model, if(config_json IS NULL, 'no_settings', reason) AS reason
    FROM model_status LEFT JOIN area_settings USING (area)
)
SELECT outcomes.area, outcomes.model, reason IS NULL AS ok, reason, counts.* EXCLUDE (area, model, n_blank_formulas)
FROM outcomes
LEFT JOIN extracted_counts AS counts ON counts.area = outcomes.area AND counts.model = outcomes.model AND reason IS NULL
