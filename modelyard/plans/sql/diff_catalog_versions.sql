WITH expected AS (
    SELECT * REPLACE (if(relation = 'tables', NULL, detail) AS detail)
    FROM dictionary_rows SEMI JOIN model_files USING (area, model)
),
actual AS (
    SELECT * REPLACE (if(relation = 'tables', NULL, detail) AS detail)
    FROM extracted_rows SEMI JOIN dictionary_rows USING (area, model)
)
SELECT *, 'expected' AS side, count(*) AS n_rows FROM (FROM expected EXCEPT ALL FROM actual) GROUP BY ALL
UNION ALL
SELECT *, 'actual', count(*) FROM (FROM actual EXCEPT ALL FROM expected) GROUP BY ALL
