"""A hand-written synthetic corpus, small enough that its expected design can be derived manually."""

import json

FARES = {
    "Model/tables/Usos Diarios.tmdl": (
        "table 'Usos Diarios'\n"
        "\tcolumn Fecha\n\t\tdataType: dateTime\n"
        "\tcolumn 'Id Ruta'\n\t\tdataType: int64\n"
        "\tcolumn Importe\n\t\tdataType: currency\n"
        "\tmeasure Recaudo\n\t\texpression: = SUMX('Usos Diarios',\n\t\t[Importe])\n"
    ),
    "Model/tables/Ruta.tmdl": "column 'Id Ruta'\r\n dataType: int64\r\ncolumn 'Vigente Desde'\r\n dataType: date\r\n",
    "Model/tables/LocalDateTable_7.tmdl": "column Date\n dataType: dateTime\n",
    "Model/relationships.tmdl": (
        "relationship a\n fromColumn: 'Usos Diarios'.'Id Ruta'\n toColumn: Ruta[Id Ruta]\n"
        "relationship b\n fromColumn: 'Usos Diarios'.Fecha\n toColumn: LocalDateTable_7.Date\n"
    ),
}
DEPOTS = {
    "Model/tables/Patios.tmdl": "column Nombre\n dataType: string\ncolumn Estado\n dataType: string\n",
    "Model/relationships.tmdl": "",
}
MODEL_WITHOUT_RELATIONSHIPS = {
    "Model/tables/Rota.tmdl": "column a\n dataType: string\n"
}


def make_signature(area, model, mtime_ns=100):
    record = {
        "pbix_name": f"{model}.pbix",
        "pbix_path": f"/{area}/{model}.pbix",
        "pbix_size": 9,
    }
    return json.dumps({**record, "pbix_mtime_ns": mtime_ns})


def make_folder_tables(models, mtime_ns=100):
    """Build the folder input tables from a mapping of ``(area, model)`` to files. No folder has a signature."""
    return {
        "area_settings": [
            (area, "{}") for area in sorted({area for area, _ in models})
        ],
        "source_files": [
            (area, f"{model}.pbix", f"/{area}/{model}.pbix", 9, mtime_ns)
            for area, model in models
        ],
        "model_folders": [
            (*model, True, True, mtime_ns, None, None) for model in models
        ],
        "model_files": [
            (*model, path, text)
            for model, files in models.items()
            for path, text in files.items()
        ],
    }


TWO_AREA_MODELS = {
    ("007", "fares"): FARES,
    ("007", "broken"): MODEL_WITHOUT_RELATIONSHIPS,
    ("north", "depots"): DEPOTS,
}
