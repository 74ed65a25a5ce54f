SELECT * FROM dictionary_rows SEMI JOIN list_sources USING (area, model)
