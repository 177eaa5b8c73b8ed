"""Ad exports read as streams, cleaned exactly as the batch ingest cleans them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.exports import DEFAULT_EXPORTS, AdExport, marketing_rows


def export_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the export in ``folder`` that matches ``name_glob``.

    An export is a single file or a folder of part files.  New files are picked
    up in the order they appear; ``max_files_per_trigger`` bounds the size of
    each micro-batch.  The schema is taken from the files already present; an
    export without any is an error.
    """
    # A stream source takes a plain path for a folder only, but a pattern for either.
    if name_glob and not any(sign in name_glob for sign in "*?[{"):
        name_glob = f"{name_glob[:-1]}[{name_glob[-1]}]"
    pattern = f"{folder}/{name_glob}" if name_glob else folder
    schema = spark.read.format(fmt).load(pattern).schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(pattern)


# A streamed export: (folder, file-name glob or None for every file, channel).
StreamSource = tuple[str, str | None, str]


def marketing_stream(
    spark: SparkSession,
    sources: list[StreamSource],
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The typed marketing rows of several export streams.

    Header normalisation, measure coercion and channel tagging are those of
    the batch ingest, so a stream and a batch over the same rows agree.
    """
    exports = [
        AdExport(channel, export_stream(spark, folder, glob, fmt, max_files_per_trigger))
        for folder, glob, channel in sources
    ]
    return marketing_rows(exports)


def folder_sources(folder: str, fmt: str = "parquet") -> list[StreamSource]:
    """The standard exports of a data set folder, one stream per export file."""
    return [(folder, f"{name}.{fmt}", channel) for name, channel in DEFAULT_EXPORTS]
