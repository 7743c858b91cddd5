"""Compare queries that have a SQL equivalent against the results from DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tests.warehouse import assert_rows
from treemill.queries import cleaning, output, quality, reports

SQL_EQUIVALENTS = {
    cleaning.clean_amounts: cleaning.CLEAN_AMOUNTS_SQL,
    cleaning.escape_xml_text: cleaning.ESCAPED_TEXT_SQL,
    cleaning.keep_first_per_order: cleaning.DEDUPLICATE_ORDERS_SQL,
    cleaning.drop_duplicate_rows: cleaning.DISTINCT_ITEMS_SQL,
    reports.enrich_with_region: reports.ORDERS_WITH_REGION_SQL,
    reports.order_totals: reports.ORDER_TOTALS_SQL,
    reports.renest_orders: reports.NESTED_ORDERS_SQL,
    quality.quality_report: quality.QUALITY_RESULTS_SQL,
    quality.load_row_counts: quality.ROWS_PER_LOAD_SQL,
    quality.null_profile: quality.NULL_PROFILE_SQL,
    quality.orphan_children: quality.MISSING_PARENTS_SQL,
    quality.children_per_parent: quality.CHILDREN_PER_PARENT_SQL,
    quality.top_parents_by_items: quality.TOP_PARENTS_SQL,
    quality.duplicate_keys: quality.DUPLICATE_KEYS_SQL,
    quality.largest_records: quality.LARGEST_RECORDS_SQL,
    output.write_partitioned_orders: output.ORDERS_PER_DATE_AND_REGION_SQL,
    output.reload_late_partitions: output.ORDERS_PER_RELOADED_DATE_SQL,
    output.register_external_tables: output.ROWS_PER_STATUS_SQL,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_equivalent(run, warehouse, query):
    with duckdb.connect() as connection:
        for table_path in Path(warehouse.path).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(SQL_EQUIVALENTS[query]).to_arrow_table()
    result = run(query)
    assert result.columns == expected.column_names
    assert_rows(result, expected.to_pylist())
