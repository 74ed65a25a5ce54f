SELECT *, false AS refreshed FROM dictionary_rows ANTI JOIN refreshed_models USING (area, model)
UNION ALL
SELECT *, true FROM extracted_rows SEMI JOIN refreshed_models USING (area, model)
