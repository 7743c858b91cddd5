"""Validate a feed against an XML Schema (XSD), quarantining invalid and corrupt records."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill import storage
from treemill.functions.tree import record_parse_error
from treemill.plans.layout import LayoutError
from treemill.sinks.parquet import write_partitioned_records
from treemill.staging import scratch_folder

log = logging.getLogger(__name__)

VERDICTS = ("valid", "invalid", "corrupt")

_REJECTED = "#refused"


@dataclass(frozen=True)
class XsdValidationReport:
    """All written records with their ``verdict`` and ``reason``, and the count per verdict."""

    records: DataFrame
    counts: dict[str, int]


def gate_records(
    records: DataFrame, row_tag: str, xsd_path: str, output_folder: str
) -> XsdValidationReport:
    """Validate records against an XSD and write them unchanged, partitioned by ``verdict``.

    Runs in one pass without a shuffle. A malformed record is ``corrupt``, and its ``reason`` gives
    the error location. Spark's XML Schema 1.0 validator checks each remaining record independently.
    The schema must be a single self-contained file; if it does not compile, ``LayoutError`` is
    raised before anything is written.
    """
    spark = records.sparkSession
    schema = storage.read_text(xsd_path)
    _require_valid_xsd(spark, schema, xsd_path)
    with scratch_folder(spark) as scratch:
        # Executors cache schemas by path, so each run uses a copy at a new path.
        storage.write_text(f"{scratch}/schema.xsd", schema)
        options = {
            "rowValidationXSDPath": f"{scratch}/schema.xsd",
            "columnNameOfCorruptRecord": _REJECTED,
        }
        parse_error = F.col("reason")
        well_formed_xml = F.when(parse_error.isNull(), F.col("record_xml"))
        is_rejected = F.from_xml(well_formed_xml, f"`{_REJECTED}` string", options)[
            _REJECTED
        ].isNotNull()
        verdict = F.when(parse_error.isNotNull(), "corrupt").when(
            is_rejected, "invalid"
        )
        xsd_error = F.lit(f"does not conform to {posixpath.basename(xsd_path)}")
        validated_df = (
            records.withColumn("reason", record_parse_error("record_xml", row_tag))
            .withColumn("verdict", verdict.otherwise("valid"))
            .withColumn(
                "reason",
                F.when(F.col("verdict") == "invalid", xsd_error).otherwise(parse_error),
            )
        )
        counts = {name: F.count_if(F.col("verdict") == name) for name in VERDICTS}
        report = XsdValidationReport(
            *write_partitioned_records(validated_df, output_folder, ["verdict"], counts)
        )
    log.info("records per verdict: %s", report.counts)
    return report


def _require_valid_xsd(spark: SparkSession, schema: str, path: str) -> None:
    """Compile a schema with the validator that the executors will use."""
    jvm = spark.sparkContext._jvm
    factory = getattr(jvm, "javax.xml.validation.SchemaFactory").newDefaultInstance()
    schema_stream = getattr(jvm, "java.io.ByteArrayInputStream")(schema.encode())
    try:
        factory.newSchema(
            getattr(jvm, "javax.xml.transform.stream.StreamSource")(schema_stream)
        )
    except Py4JJavaError as error:
        message = error.java_exception.getMessage()
        raise LayoutError(f"{path} is no usable XML Schema: {message}") from None
