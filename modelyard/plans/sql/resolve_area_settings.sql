WITH documents AS (
    SELECT
        area,
        config_json,
        CASE WHEN json_type(try_cast(config_json AS JSON)) = 'OBJECT' THEN config_json END AS document
    FROM area_settings
),
members AS (
    SELECT area, key, arg_max_null(value, id) AS value
    FROM documents, json_each(document)
    GROUP BY ALL
),
settings AS (
    SELECT area, key, value FROM members WHERE key = 'area_id'
    UNION ALL
    SELECT area, 'paths.' || path.key, arg_max_null(path.value, path.id)
    FROM members, json_each(members.value) AS path
    WHERE members.key = 'paths' AND json_type(members.value) = 'OBJECT'
    GROUP BY ALL
),
texts AS (
    SELECT
        area,
        map(
            list(key),
            list(
                nullif(
                    regexp_replace(value ->> '$', '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ''
                )
            )
        ) AS given
    FROM settings
    WHERE json_type(value) = 'VARCHAR'
    GROUP BY area
),
chosen AS (
    SELECT *, list_transform(
        [
            coalesce(given['paths.pbix_in'], 'PBIXs'),
            coalesce(given['paths.pbix_descompuestos'], 'PBIXs_descompuestos'),
            coalesce(given['paths.output'], 'PBIXs_output'),
            coalesce(given['paths.log_file'], 'proceso_pbix.log')
        ],
        lambda path: if(starts_with(path, '/'), path, '/srv/bi/' || area || '/' || path)
    ) AS paths
    FROM documents LEFT JOIN texts USING (area)
)
SELECT
    area,
    CASE WHEN config_json IS NULL THEN 'missing' WHEN document IS NULL THEN 'invalid' ELSE 'ok' END AS config_state,
    coalesce(given['area_id'], area) AS area_id,
    area_id = area AS id_matches,
    paths[1] AS input_path,
    paths[2] AS unpack_path,
    paths[3] AS output_path,
    paths[4] AS log_path,
    config_json IS NOT NULL AS can_launch
FROM chosen
