WITH kinds (kind, pattern) AS (VALUES
    (1, 'consolidado/Diccionario_Consolidado_[^/]*\.xlsx'),
    (2, 'normalizado/Diccionario_Normalizado_[^/]*\.xlsx'),
    (3, 'silver/entidades/11_EntidadesCanonicas_[^/]*\.xlsx'),
    (4, 'silver/claves/12_ClavesCanonicas_[^/]*\.xlsx'),
    (5, 'silver/particionado/13_ParticionadoSilver_[^/]*\.xlsx'),
    (6, 'silver/historizacion/14_HistorizacionSilver_[^/]*\.xlsx'),
    (7, 'silver/bronze_minima/15_BronzeMinima_[^/]*\.xlsx'),
    (8, 'silver/bronze_minima/15_BronzeMinima_[^/]*\.csv')
)
SELECT area, kind, rel_path, size_bytes, modified_at, count(*) OVER (PARTITION BY area, kind) AS n_versions
FROM output_files JOIN kinds ON regexp_full_match(rel_path, 'PBIXs_output/' || pattern)
QUALIFY row_number() OVER (PARTITION BY area, kind ORDER BY modified_at DESC, rel_path) = 1
