WITH variants AS (
    SELECT
        area,
        coalesce(nullif(array_to_string(regexp_extract_all(lower(measure_name), '[a-z0-9]+'), '_'), ''), measure_name)
            AS measure,
        regexp_replace(lower(dax), '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS formula,
        count(DISTINCT model) AS n_models
    FROM dict_measures
    WHERE formula != ''
    GROUP BY ALL
)
SELECT
    area,
    measure,
    (row_number() OVER (PARTITION BY area, measure ORDER BY n_models DESC, formula))::INT AS variant_rank,
    formula,
    n_models
FROM variants
QUALIFY count(*) OVER (PARTITION BY area, measure) > 1
