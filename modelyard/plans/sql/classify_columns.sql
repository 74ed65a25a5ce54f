WITH labelled AS (
    SELECT *, upper(trim(regexp_replace(table_class, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')) AS tidy FROM dict_tables
),
labels AS (
    SELECT
        area, model, table_name,
        first(table_class ORDER BY tidy, table_class) AS table_class,
        count(DISTINCT tidy) > 1 AS class_conflict
    FROM labelled
    WHERE tidy != ''
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(class_conflict, false) AS class_conflict)
FROM dict_columns LEFT JOIN labels USING (area, model, table_name)
