"""Queries that infer a feed's schema and normalize it into tables without a mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from treemill.frames import local_frame
from treemill.jobs import normalize
from treemill.jobs.freeze import freeze_schema
from treemill.operators import inference, nodes, reshape
from treemill.operators.parse import parse_valid_records
from treemill.plans.feeds import CATALOG, ORDER_LAYOUT, ORDERS, TEXT
from treemill.plans.layout import VALUE_FIELD, Layout
from treemill.sources.tables import read_intake, read_records
from treemill.staging import new_folder

SAMPLING_RATIO = 0.1


def infer_record_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Describe every field path in the catalog feed and save the inferred layout for later loads.

    Scans all records, since a single one can widen a number to a string or a field to an array.
    """
    frozen = freeze_schema(
        _read_catalog_records(spark, sf_dir),
        CATALOG.row_tag,
        new_folder(spark, "schema"),
    )
    return inference.merge_by_field_path(frozen.fields)


def draft_mapping_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a draft mapping of the whole catalog feed and return each column with its record count.

    Users can delete unneeded columns from the draft instead of writing paths by hand.
    """
    frozen = freeze_schema(
        _read_catalog_records(spark, sf_dir),
        CATALOG.row_tag,
        new_folder(spark, "draft"),
    )
    columns = [
        (table.name, name, path, table.types[name].simpleString())
        for table in frozen.tables
        for name, path in table.paths().items()
    ]
    schema = (
        "table_name string, column_name string, source_path string, value_type string"
    )
    mapping_df = local_frame(spark, columns, schema)
    source_path = F.concat_ws(
        ".", "field_path", F.when(F.col("is_nested"), VALUE_FIELD)
    )
    counts = frozen.fields.groupBy(source_path.alias("source_path")).agg(
        F.max("record_count").alias("record_count")
    )
    return mapping_df.join(counts, "source_path", "left").select(
        *mapping_df.columns, "record_count"
    )


def infer_schema_sampled(
    spark: SparkSession, sf_dir: str, ratio: float = SAMPLING_RATIO
) -> DataFrame:
    """Estimate the order feed's field paths and their record counts from a sample.

    Sampling is sufficient for initial profiling of a large feed, but may miss rare fields.
    """
    return inference.sample_fields(
        read_intake(spark, sf_dir, ORDERS), ORDERS.row_tag, ratio
    )


def detect_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List incoming field paths that are missing from the order layout and so dropped on load.

    A path's senders and first-seen time help distinguish a new field from one sender's mistake.
    """
    return inference.find_unknown_fields(
        read_records(spark, sf_dir, ORDERS), ORDER_LAYOUT
    )


def schema_conflicts_between_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List catalog field paths that are arrays in only some chunks or have conflicting types.

    These fields break any load that infers its schema from a single delivery.
    """
    return inference.find_conflicting_fields(
        read_records(spark, sf_dir, CATALOG), CATALOG.row_tag
    )


def discover_child_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a child table per repeated catalog element and return every row's keys and values.

    Arrays are detected at any depth. Each element references its nearest enclosing array element,
    if any.
    """
    records = _read_catalog_records(spark, sf_dir)
    output_dir = new_folder(spark, "lists")
    tables = normalize.write_list_tables(records, CATALOG.row_tag, output_dir)
    return normalize.read_list_elements(spark, tables)


def auto_main_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the catalog's wide main table and return it unpivoted, since its columns are dynamic.

    The table contains every value that is not inside an array, with structs flattened.
    """
    records = _read_catalog_records(spark, sf_dir)
    output_dir = new_folder(spark, "main")
    return normalize.write_wide_table(records, CATALOG.row_tag, output_dir).cells()


def unnest_nested_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively flatten catalog records and their components into one self-referencing table.

    Entries are linked by ``trail``, their position in the hierarchy, because their ids may be
    missing or duplicated.
    """
    fields = {"entry_id": "@ID", "entry_name": "Name"}
    return nodes.unnest_records(
        _read_catalog_records(spark, sf_dir), CATALOG.row_tag, "Components", fields
    )


def capture_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every attribute of every catalog element into one long-format table.

    No schema is required, so values can be queried before the feed's structure is known.
    """
    return nodes.list_attributes(_read_catalog_records(spark, sf_dir), CATALOG.row_tag)


def read_prefixed_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each catalog record's ``Grade``, both by exact prefixed name and ignoring prefixes.

    Namespaces are not resolved because senders use undeclared prefixes. If several elements match,
    the last one is returned.
    """
    tags = {"grade": "Grade", "ext_grade": "ext:Grade", "aux_grade": "aux:Grade"}
    grades = {
        alias: nodes.child_values(F.col("nodes"), tag) for alias, tag in tags.items()
    }
    grades["any_grade"] = nodes.child_values(
        F.col("nodes"), "Grade", ignore_prefix=True
    )
    return _read_catalog_nodes(spark, sf_dir).select(
        "record_id",
        *(
            F.try_element_at(values, F.lit(-1)).alias(alias)
            for alias, values in grades.items()
        ),
        F.size(grades["any_grade"]).alias("grade_count"),
    )


def flatten_nested_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the catalog's package sizes into top-level columns, keeping its links as an array.

    Intended for tools that cannot read structs. Each column is named after its field path, with
    dots replaced by ``_``.
    """
    dimension = {"_Unit": TEXT, "_VALUE": IntegerType()}
    fields = {
        "_ID": LongType(),
        "Name": TEXT,
        "Package": {
            "Size": {"Width": dimension, "Height": dimension},
            "Stackable": TEXT,
        },
        "Links": {"Link": [{"_Href": TEXT}]},
    }
    nested = parse_valid_records(
        _read_catalog_records(spark, sf_dir), Layout.of(CATALOG.row_tag, fields)
    )
    return reshape.flatten_structs(nested)


def strip_attribute_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip the prefix from the catalog's attribute columns.

    ``_Name`` becomes ``Name_attr`` to avoid colliding with the ``Name`` element.
    """
    fields = {
        "Name": TEXT,
        "Code": TEXT,
        "_ID": LongType(),
        "_Name": TEXT,
        "_Rev": IntegerType(),
    }
    nested = parse_valid_records(
        _read_catalog_records(spark, sf_dir), Layout.of(CATALOG.row_tag, fields)
    )
    return reshape.strip_attribute_prefix(nested.select(*fields, "record_id"))


def _read_catalog_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_records(spark, sf_dir, CATALOG).select("record_id", "record_xml")


def _read_catalog_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nodes.read_nodes(_read_catalog_records(spark, sf_dir), CATALOG.row_tag)
