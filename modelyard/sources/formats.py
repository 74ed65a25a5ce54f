"""File formats with read and write options for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class Format:
    """A Spark data source and its options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to ``path``, failing if the path already exists."""
        df.write.format(self.name).options(**self.write_options).partitionBy(
            *partition_by
        ).save(path)

    def reader(self, spark: SparkSession, schema: str) -> DataFrameReader:
        """Return a reader configured for files produced by :meth:`write`."""
        return spark.read.format(self.name).options(**self.read_options).schema(schema)


PARQUET = Format("parquet")

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON = Format("json", _TIMESTAMP_OPTIONS, {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"})

_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LOSSLESS_CSV_READ_OPTIONS = {
    **_LOSSLESS_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
    # if nullValue is a sentinel that never appears in the data.
    "nullValue": uuid.uuid4().hex,
    # Defaults to the NUL character, which would then be stripped from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
}
CSV = Format("csv", _LOSSLESS_CSV_OPTIONS, _LOSSLESS_CSV_READ_OPTIONS)
