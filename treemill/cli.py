"""Command-line interface with one subcommand per job, for schedulers and shell scripts.

The exit status is 0 on success, 1 if a check or a table failed, and 2 for invalid arguments.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from treemill import storage
from treemill.jobs.discover import ingest_with_inferred_schema
from treemill.jobs.end_to_end import split_load_and_validate
from treemill.jobs.freeze import freeze_schema
from treemill.jobs.gate import gate_records
from treemill.jobs.generate import write_generated_orders
from treemill.jobs.incremental import IncrementalTables
from treemill.jobs.ingest import ingest_files
from treemill.jobs.maintenance import compact_table
from treemill.jobs.outline import outline_files
from treemill.jobs.repair import repair_files
from treemill.jobs.split import RECORDS_PER_CHUNK, split_files
from treemill.jobs.transcode import transcode
from treemill.jobs.validate import (
    ValidationError,
    write_lint_report,
    write_quality_report,
)
from treemill.plans.feeds import LAYOUTS
from treemill.plans.layout import Layout, LayoutError
from treemill.plans.mapping import MappingError, TableSpec, parse_mapping
from treemill.plans.rules import parse_rules
from treemill.session import build_session
from treemill.sinks.parquet import DEFAULT_COMPRESSION, write_table
from treemill.sources.files import list_files
from treemill.sources.framing import read_xml_records
from treemill.sources.reading import Reading
from treemill.streaming.files import load_arriving_files

log = logging.getLogger(__name__)

# A command returns True to signal a failure (exit status 1).
Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("treemill").setLevel(logging.INFO)
    try:
        return int(
            bool(args.command(SparkSession.getActiveSession() or build_session(), args))
        )
    except ValidationError as error:
        log.error("%s", error)
        return 1
    except (LayoutError, MappingError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 2


def _split(spark: SparkSession, args: Namespace) -> bool:
    """split XML files into small well-formed chunks"""
    report = split_files(
        spark,
        args.input,
        args.output,
        args.row_tag,
        args.records_per_chunk,
        reading=_read_options(args),
    )
    return report.rejected_files > 0


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """load XML files into the Parquet tables of a mapping"""
    ingest_files(
        spark,
        args.input,
        args.output,
        args.row_tag,
        args.mapping,
        args.files,
        layout=_layout(args) if args.layout else None,
        infer=args.infer,
        reading=_read_options(args),
        keep_corrupt=args.keep_corrupt,
        compression=args.compression,
    )


def _discover(spark: SparkSession, args: Namespace) -> bool:
    """load XML files into tables that follow from their inferred schema"""
    report = ingest_with_inferred_schema(
        spark,
        args.input,
        args.output,
        args.row_tag,
        args.files,
        args.keep_structs,
        _read_options(args),
    )
    return bool(report.tables.failed)


def _run(spark: SparkSession, args: Namespace) -> bool:
    """split XML files, load the chunks and validate the tables"""
    layout, tables = _load_layout_and_tables(args)
    options = (
        args.required,
        args.records_per_chunk,
        args.files,
        _read_options(args),
        args.chunks,
    )
    report = split_load_and_validate(
        spark, args.input, args.output, layout, tables, *options
    )
    return bool(report.split.rejected_files or report.checks.failed)


def _load_new(spark: SparkSession, args: Namespace) -> None:
    """append the files that have landed since the last run to a mapping's tables"""
    tables = IncrementalTables(
        args.output, *_load_layout_and_tables(args), _read_options(args)
    )
    if args.poll_seconds:
        load_arriving_files(spark, args.input, tables, poll_seconds=args.poll_seconds)
    else:
        # Unlike a streaming file source, the listing and ledger don't keep file names in memory.
        files_df = list_files(spark, args.input, args.pattern).rows
        tables.load_new(files_df.select("source_file", "path", "size"))


def _infer(spark: SparkSession, args: Namespace) -> None:
    """save the layout that XML files show, and a draft of a mapping for it"""
    records_df = read_xml_records(spark, args.input, args.row_tag, _read_options(args))
    freeze_schema(
        records_df.sample(args.sampling_ratio, seed=1), args.row_tag, args.output
    )


def _outline(spark: SparkSession, args: Namespace) -> None:
    """say which elements of unknown XML files repeat and how large they get"""
    paths_df = outline_files(spark, args.input, args.output, _read_options(args))
    paths_df.filter("is_candidate").orderBy("total_bytes", ascending=False).show(
        truncate=False
    )


def _validate_xsd(spark: SparkSession, args: Namespace) -> bool:
    """sort the records of XML files by whether they conform to an XML Schema"""
    records_df = read_xml_records(spark, args.input, args.row_tag, _read_options(args))
    counts = gate_records(records_df, args.row_tag, args.schema, args.output).counts
    return counts["valid"] < sum(counts.values())


def _lint(spark: SparkSession, args: Namespace) -> bool:
    """write a table that says which files are well-formed and where records are corrupt"""
    _, malformed_count = write_lint_report(
        spark, args.input, args.output, args.row_tag, _read_options(args)
    )
    return malformed_count > 0


def _repair(spark: SparkSession, args: Namespace) -> None:
    """rewrite malformed XML files as well-formed chunks"""
    layout = _layout(args) if args.layout else LAYOUTS.get(args.row_tag)
    options = args.root_tag, layout, args.records_per_chunk, _read_options(args)
    report_df = repair_files(spark, args.input, args.output, args.row_tag, *options)
    write_table(report_df, f"{args.output}/_report")


def _transcode(spark: SparkSession, args: Namespace) -> None:
    """rewrite XML files in UTF-8"""
    transcode(spark, args.input, args.output, args.pattern)


def _check(spark: SparkSession, args: Namespace) -> bool:
    """evaluate quality rules over a folder of tables"""
    rules = parse_rules(storage.read_text(args.rules))
    table_names = {
        name for rule in rules for name in (rule.table, rule.other_table) if name
    }
    paths = {
        name: f"{args.input}/{storage.encode_folder_name(name)}" for name in table_names
    }
    tables = {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if storage.exists(path)
    }
    if not tables:
        raise FileNotFoundError(
            f"{args.input} holds none of the tables that the rules name"
        )
    return bool(write_quality_report(tables, rules, args.output).failed)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """rewrite a Parquet table of many small files into few large ones"""
    compact_table(spark, args.input, args.output)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """write invented orders as XML files, for load tests"""
    counts = args.orders, args.items, args.tags
    write_generated_orders(spark, args.output, *counts, args.records_per_chunk)


def _read_options(args: Namespace) -> Reading:
    return Reading(args.pattern, args.own_encodings, accept_doctype=args.accept_doctype)


def _layout(args: Namespace) -> Layout:
    custom_layout = (
        Layout.from_json(storage.read_text(args.layout)) if args.layout else None
    )
    layout = custom_layout or LAYOUTS.get(args.row_tag)
    if layout is None or layout.row_tag != args.row_tag:
        raise LayoutError(
            f"give a --layout for {args.row_tag}; the command infer writes one"
        )
    return layout


def _load_layout_and_tables(args: Namespace) -> tuple[Layout, list[TableSpec]]:
    layout = _layout(args)
    return layout, parse_mapping(storage.read_text(args.mapping), layout)


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError("must be a whole number above zero")
    return int(text)


_ARGUMENTS = {
    "input": dict(help="a file or folder, as a path or URI"),
    "output": dict(help="the folder to write to"),
    "row_tag": dict(help="the element that is one record"),
    "root_tag": dict(
        help="the element to put around the records of a file that lost its root"
    ),
    "mapping": dict(help="a JSON file of tables, columns and sources"),
    "rules": dict(help="a JSON file of quality rules"),
    "schema": dict(help="an XML Schema file"),
    "orders": dict(type=_parse_count, help="how many orders to invent"),
    "--layout": dict(help="a JSON file with the records' schema"),
    "--infer": dict(
        action="store_true", help="infer the layout even if there is a built-in one"
    ),
    "--compression": dict(
        default=DEFAULT_COMPRESSION, help="such as gzip (default: %(default)s)"
    ),
    "--pattern": dict(
        default="*", help="which file names to read (default: %(default)s)"
    ),
    "--files": dict(
        type=_parse_count,
        help="files for the main table; child tables get half as many",
    ),
    "--records-per-chunk": dict(
        type=_parse_count,
        default=RECORDS_PER_CHUNK,
        help="at most this many (default: %(default)s)",
    ),
    "--required": dict(
        nargs="+", default=(), help="main table columns that must be filled"
    ),
    "--own-encodings": dict(
        action=BooleanOptionalAction,
        default=True,
        help="read each file in the encoding it names",
    ),
    "--accept-doctype": dict(
        action="store_true", help="pass over document type declarations"
    ),
    "--chunks": dict(help="another folder for the chunks than one in the output"),
    "--keep-corrupt": dict(
        action="store_true", help="write the text of corrupt records as well"
    ),
    "--keep-structs": dict(
        action="store_true", help="flatten structures into the main table"
    ),
    "--sampling-ratio": dict(
        type=float, default=1.0, help="the share of records to look at"
    ),
    "--poll-seconds": dict(
        type=_parse_count, help="keep running, and look for new files this often"
    ),
    "--items": dict(type=int, default=3, help="items per order (default: %(default)s)"),
    "--tags": dict(type=int, default=2, help="tags per order (default: %(default)s)"),
}

_XML_ARGS = ("input", "output", "row_tag")
_MAPPING_ARGS = (*_XML_ARGS, "mapping", "--layout")
_READ_ARGS = ("--pattern", "--own-encodings", "--accept-doctype")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "split": (_split, [*_XML_ARGS, *_READ_ARGS, "--records-per-chunk"]),
    "ingest": (
        _ingest,
        [
            *_MAPPING_ARGS,
            "--infer",
            *_READ_ARGS,
            "--files",
            "--compression",
            "--keep-corrupt",
        ],
    ),
    "discover": (_discover, [*_XML_ARGS, *_READ_ARGS, "--files", "--keep-structs"]),
    "run": (
        _run,
        [
            *_MAPPING_ARGS,
            *_READ_ARGS,
            "--files",
            "--records-per-chunk",
            "--chunks",
            "--required",
        ],
    ),
    "load-new": (_load_new, [*_MAPPING_ARGS, *_READ_ARGS, "--poll-seconds"]),
    "infer": (_infer, [*_XML_ARGS, *_READ_ARGS, "--sampling-ratio"]),
    "outline": (_outline, ["input", "output", *_READ_ARGS]),
    "gate": (_validate_xsd, [*_XML_ARGS, "schema", *_READ_ARGS]),
    "lint": (_lint, [*_XML_ARGS, *_READ_ARGS]),
    "repair": (
        _repair,
        [*_XML_ARGS, "root_tag", "--layout", *_READ_ARGS, "--records-per-chunk"],
    ),
    "transcode": (_transcode, ["input", "output", "--pattern"]),
    "check": (_check, ["input", "output", "rules"]),
    "compact": (_compact, ["input", "output"]),
    "generate": (
        _generate,
        ["output", "orders", "--items", "--tags", "--records-per-chunk"],
    ),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="treemill", description="Turn nested XML into tables, on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    return parser
