WITH delivered AS MATERIALIZED (
    SELECT row_id, area, entity, attribute, raw_value FROM export_rows JOIN attribute_values USING (row_id)
),
texts AS (
    SELECT row_id, attribute, area, entity, target_type, raw_value, trim(raw_value, ' ') AS text
    FROM delivered JOIN silver_table_schemas USING (area, entity, attribute)
)
SELECT
    row_id,
    attribute,
    area,
    entity,
    target_type,
    CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN CASE target_type
        WHEN 'bigint' THEN try_cast(text AS BIGINT)
        WHEN 'int' THEN try_cast(text AS INT)
        WHEN 'smallint' THEN try_cast(text AS SMALLINT)
        WHEN 'tinyint' THEN try_cast(text AS TINYINT)
    END END AS int_value,
    CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(CASE target_type
            WHEN 'double' THEN text
            WHEN 'decimal(38,10)' THEN try_cast(text AS DECIMAL(38, 10))::VARCHAR
            WHEN 'decimal(18,4)' THEN try_cast(text AS DECIMAL(18, 4))::VARCHAR
        END AS DOUBLE)
    END AS number_value,
    CASE WHEN target_type = 'boolean' AND lower(text) IN ('true', 'false') THEN lower(text) = 'true' END AS bool_value,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?') AND text >= '0001'
        THEN CASE target_type
            WHEN 'timestamp' THEN try_cast(text AS TIMESTAMP)
            WHEN 'date' THEN try_cast(text AS TIMESTAMP)::DATE::TIMESTAMP
        END
    END AS time_value,
    CASE WHEN target_type NOT IN (
        'bigint', 'int', 'smallint', 'tinyint', 'double', 'decimal(38,10)', 'decimal(18,4)', 'boolean',
        'timestamp', 'date'
    ) THEN raw_value END AS text_value,
    raw_value IS NOT NULL AND text_value IS NULL AND concat(int_value, number_value, bool_value, time_value) = ''
        AS cast_failed
FROM texts
