SELECT area, model
FROM detect_model_changes JOIN model_status USING (area, model)
WHERE ok AND action = 'extract'
