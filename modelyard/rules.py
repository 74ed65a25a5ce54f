"""Keywords and type mappings used for classification and warehouse design.

The defaults target a transport authority's Spanish-language models. Override any of them with
``Rules(date_hints=(...))`` or from a JSON document.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps the modeling tool's lowercase type names to canonical warehouse types.
CANONICAL_TYPES = {
    "int64": "bigint",
    "whole number": "bigint",
    "int32": "int",
    "int16": "smallint",
    "int8": "tinyint",
    "double": "double",
    "decimal number": "double",
    "decimal": "decimal(38,10)",
    "fixed decimal number": "decimal(38,10)",
    "currency": "decimal(18,4)",
    "string": "string",
    "variant": "string",
    "text": "string",
    "boolean": "boolean",
    "true/false": "boolean",
    "datetime": "timestamp",
    "duration": "interval",
    "date": "date",
    "time": "time",
    "binary": "binary",
}

Words = tuple[str, ...]


@dataclass(frozen=True)
class Rules:
    """Keyword lists and lookup tables. Keywords and hints match as plain substrings of lowercased names."""

    # Prefixes of auto-generated tables, and the marker for relationships to an auto-generated date table.
    technical_prefixes: Words = ("LocalDateTable", "DateTableTemplate")
    generated_calendar: str = "LocalDateTable"

    # Table classification, in order of precedence: exact name overrides, fact keywords, dimension keywords.
    class_overrides: Mapping[str, str] = field(
        default_factory=lambda: {"ACTCDE": "DIMENSION"}
    )
    fact_keywords: Words = ("uso", "flota", "km", "kilometro", "puntualidad", "ie")
    dimension_keywords: Words = (
        "ruta",
        "calendario",
        "fecha",
        "tipologia",
        "concesionario",
        "estacion",
    )

    # Data types.
    canonical_types: Mapping[str, str] = field(default_factory=CANONICAL_TYPES.copy)
    numeric_source_types: Words = ("int64", "double", "decimal")
    temporal_types: Words = ("date", "timestamp")

    # A name is a key candidate when its first or last token is one of these.
    key_words: Words = ("id", "codigo", "clave")

    # Name hints for date, validity period and audit attributes.
    date_hints: Words = ("fecha", "date", "periodo", "mes", "anio", "year")
    validity_hints: Words = ("vigencia", "version", "desde", "hasta", "inicio", "fin")
    audit_hints: Words = (
        "actualizacion",
        "actualizado",
        "modificacion",
        "estado",
        "activo",
    )

    @classmethod
    def from_json(cls, document: str) -> Rules:
        """Build rules from a JSON object whose fields override the defaults of the same name."""
        overrides = json.loads(document).items()
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides
            }
        )


DEFAULT_RULES = Rules()
