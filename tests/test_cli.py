"""Test the CLI commands against the README examples."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.warehouse import assert_rows
from treemill.cli import main

EXAMPLES = Path(__file__).parents[1] / "examples"
LOANS = f"{EXAMPLES}/loans"
RULES = f"{EXAMPLES}/loan_rules.json"
LOAN_ARGS = [
    "Loan",
    f"{EXAMPLES}/loan_mapping.json",
    "--layout",
    f"{EXAMPLES}/loan_layout.json",
]

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_and_check(spark, tmp_path):
    assert (
        main(["ingest", LOANS, f"{tmp_path}/tables", *LOAN_ARGS, "--keep-corrupt"]) == 0
    )
    loans_df, copies_df, corrupt_df = (
        spark.read.parquet(f"{tmp_path}/tables/{name}")
        for name in ("loans", "copies", "corrupt_records")
    )
    assert_rows(
        loans_df.drop("id"),
        [
            ("branch-north.xml", 1, date(2024, 4, 2), "00417", "Ode Tamsin"),
            ("branch-north.xml", 2, None, "00090", "UNKNOWN"),
            ("branch-south.xml", None, None, None, "UNKNOWN"),
            ("branch-south.xml", 4, date(2024, 4, 11), "00417", "Ode Tamsin"),
        ],
    )
    assert_rows(
        copies_df.drop("loan_id"),
        [
            (1, "B-11", "Salt & Stone", Decimal("0.50")),
            (1, "B-12", "Why 1 < 2", Decimal(0)),
            (4, "B-31", "Kites", Decimal(2)),
        ],
    )
    assert "Ebb & Flow" in corrupt_df.first()["_corrupt_record"]

    assert main(["check", f"{tmp_path}/tables", f"{tmp_path}/checks", RULES]) == 1
    checks_df = spark.read.parquet(f"{tmp_path}/checks").select("rule_name", "bad_rows")
    assert_rows(checks_df, [("unique_key", 0), ("has_due_date", 2), ("loan_exists", 0)])


def test_infer_then_load_with_saved_mapping_and_layout(spark, tmp_path):
    assert main(["infer", LOANS, str(tmp_path), "Loan"]) == 0
    load_args = [
        "Loan",
        f"{tmp_path}/mapping.json",
        "--layout",
        f"{tmp_path}/layout.json",
    ]
    assert main(["load-new", LOANS, f"{tmp_path}/tables", *load_args]) == 0
    copies_df = spark.read.parquet(f"{tmp_path}/tables/copies_copy_table").dropna(
        subset="barcode"
    )
    assert_rows(
        copies_df.select("barcode", "fee"),
        [("B-11", 0.5), ("B-12", None), ("B-31", 2.0)],
    )


def test_orders_with_different_schema_load_with_inference(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<Order><Total>5</Total></Order>")
    (tmp_path / "mapping.json").write_text(
        '{"t": [{"column": "total", "source": "Total"}]}'
    )
    command = [
        "ingest",
        str(tmp_path),
        f"{tmp_path}/out",
        "Order",
        f"{tmp_path}/mapping.json",
    ]
    assert (main(command), main([*command, "--infer", "--compression", "gzip"])) == (
        2,
        0,
    )
    [output_file] = tmp_path.glob("out/t/*.gz.parquet")
    assert_rows(spark.read.parquet(str(output_file)), [(5,)])


def test_lint_then_repair(tmp_path):
    assert main(["lint", LOANS, f"{tmp_path}/before", "Loan"]) == 1
    assert main(["repair", LOANS, f"{tmp_path}/repaired", "Loan", "Loans"]) == 0
    assert main(["split", f"{tmp_path}/repaired", f"{tmp_path}/chunks", "Loan"]) == 0
    [chunk] = (tmp_path / "chunks").rglob("*.xml")
    assert (
        "Ebb &amp; Flow" in chunk.read_text() and 'Branch="South"' in chunk.read_text()
    )


def test_run_reports_nulls_in_required_columns(tmp_path):
    command = [
        "run",
        f"{LOANS}/branch-north.xml",
        str(tmp_path),
        *LOAN_ARGS,
        "--required",
    ]
    assert (main([*command, "loan_number"]), main([*command, "due_on"])) == (0, 1)


def test_generate_transcode_discover_and_compact(spark, tmp_path):
    assert main(["generate", f"{tmp_path}/xml", "12", "--records-per-chunk", "5"]) == 0
    assert main(["transcode", f"{tmp_path}/xml", f"{tmp_path}/recoded"]) == 0
    assert (
        main(
            ["discover", f"{tmp_path}/recoded/utf8", f"{tmp_path}/tables", "OrderItems"]
        )
        == 0
    )
    assert main(["compact", f"{tmp_path}/tables/Item_table", f"{tmp_path}/items"]) == 0
    assert spark.read.parquet(f"{tmp_path}/items").count() == 36


def test_rejects_invalid_arguments(tmp_path):
    assert main(["run", LOANS, str(tmp_path), *LOAN_ARGS[:2]]) == 2
    assert main(["ingest", f"{tmp_path}/missing", str(tmp_path), *LOAN_ARGS]) == 2
    with pytest.raises(SystemExit):
        main(["split", LOANS, str(tmp_path), "Loan", "--records-per-chunk", "0"])
