WITH formulas AS (
    SELECT *, lower(coalesce(
        replace(nullif(regexp_extract(measure_name, '^(''(?:[^'']|'''')*'')(?:[^'']|$)', 1), '')[2:-2], '''''', ''''),
        split_part(measure_name, ' =', 1)
    )) AS measure
    FROM dict_measures
),
tokens AS (
    SELECT area, model, table_name, measure, unnest(regexp_extract_all(
        dax, '"[^"]*"|(?:(''(?:[^'']|'''')*'')|([\pL\pN_]+))?(\[[^\[\]]*\])', ['quoted', 'bare', 'bracketed']
    ), recursive := true)
    FROM formulas
),
mentions AS (
    SELECT
        *,
        coalesce(replace(nullif(quoted, '')[2:-2], '''''', ''''), nullif(bare, '')) AS named_table,
        lower(coalesce(named_table, table_name)) AS owner,
        lower(bracketed[2:-2]) AS ref_name
    FROM tokens
    WHERE bracketed != ''
),
resolved AS (
    SELECT *, CASE
        WHEN named_table IS NULL AND (area, model, ref_name) IN (SELECT (area, model, measure) FROM formulas)
            THEN 'measure'
        WHEN (area, model, owner, ref_name) IN (SELECT (area, model, lower(table_name), plain_name) FROM plain_columns)
            THEN 'column'
        ELSE 'unresolved'
    END AS ref_kind
    FROM mentions
)
SELECT DISTINCT area, model, measure, ref_kind, if(ref_kind = 'measure', NULL, owner) AS ref_table, ref_name
FROM resolved
