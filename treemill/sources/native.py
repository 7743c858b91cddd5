"""Read folders of well-formed chunks with Spark's built-in XML data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from treemill.functions.convert import convert, fails_to_convert_sql
from treemill.functions.sql import quoted
from treemill.plans.layout import ATTRIBUTE_PREFIX, VALUE_FIELD

_DEFAULT_OPTIONS = {
    "nullValue": "",
    "ignoreSurroundingSpaces": "false",
    "recursiveFileLookup": "true",
}


def scan_chunks(
    spark: SparkSession,
    path: str,
    row_tag: str,
    schema: StructType | None = None,
    pattern: str = "*.xml",
    mode: str = "PERMISSIVE",
    **options: str,
) -> DataFrame:
    """Read chunk files as nested rows, with attributes as ``_name`` and empty values as null.

    Intended for ad hoc exploration: the schema is inferred if omitted, and ``options`` such as
    ``samplingRatio``, ``excludeAttribute`` and ``ignoreNamespace`` are passed to the data source.
    It ignores the manifest, reads each file in a single task and drops the rest of a file after a
    corrupt record, so use :func:`treemill.sources.framing.read_xml_records` for ingestion.
    """
    read_options = {
        **_DEFAULT_OPTIONS,
        **options,
        "rowTag": row_tag,
        "pathGlobFilter": pattern,
        "mode": mode,
    }
    reader = spark.read.format("xml").options(**read_options)
    if schema is None or mode.upper() == "FAILFAST":
        return reader.load(path, schema=schema)

    # In every parse mode, the data source fails on a type mismatch in an attribute of the row element.
    attribute_fields = [
        f
        for f in schema
        if f.name.startswith(ATTRIBUTE_PREFIX) and f.name != VALUE_FIELD
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f in attribute_fields else f
            for f in schema
        ]
    )
    df = reader.load(path, schema=read_schema)
    if mode.upper() == "DROPMALFORMED":
        for field in attribute_fields:
            df = df.filter(
                f"NOT {fails_to_convert_sql(quoted(field.name), field.dataType)}"
            )
    return df.withColumns(
        {f.name: convert(quoted(f.name), f.dataType) for f in attribute_fields}
    )
