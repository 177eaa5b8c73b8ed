"""CSV report sink and its reader.

Reports are folders of CSV part files with one header row, no index column and
no number formatting.  Quoting follows RFC 4180 (a quote inside a field is
doubled), whitespace is kept as is, NULL is an empty cell and empty text is
``""``, so free-text campaign names with commas, quotes, newlines, Unicode and
trailing spaces survive the round trip.

The writer never replaces an existing folder: a report goes to a new path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# Empty text is written quoted so that it reads back as text, not NULL.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""'}
# On reading, only an unquoted empty cell is NULL: the parser stands a NUL
# character in for it, which written text never equals.
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0000"}


def write_report(
    df: DataFrame,
    path: str,
    sort_by: list[str] | None = None,
    single_file: bool = False,
) -> str:
    """Write ``df`` as a CSV folder at a new ``path`` and return the path.

    ``single_file`` gathers the rows into one sorted file; use it only for
    tables of bounded size (day or channel grain).  Large tables are written in
    parallel, one part file per partition.
    """
    out = df.repartition(1) if single_file else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report folder back with the header and the given column types."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
