"""Generate synthetic orders at any scale for load tests."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from treemill.functions.markup import start_tag
from treemill.jobs.split import RECORDS_PER_CHUNK
from treemill.plans.feeds import MONEY, ORDER_ROOT, ORDERS
from treemill.sinks.xml_files import assign_chunk_names, write_chunks
from treemill.sources.files import FileListing, compute_task_count

log = logging.getLogger(__name__)

# Sample values for categorical fields.
_STATUSES = ("Processing", "Shipped", "Delivered", "Cancelled")
_CATEGORIES = ("Garden", "Kitchen", "Office", "Toys & Games")
_STATES = ("NOR", "EAS", "SOU", "WES")
_DISCOUNT_TYPES = ("Fixed", "Percentage")

# Approximate serialized size of an order, an item and a tag.
_ORDER_BYTES = 700
_ITEM_BYTES = 170
_TAG_BYTES = 20


def write_generated_orders(
    spark: SparkSession,
    output_folder: str,
    order_count: int,
    items_per_order: int,
    tags_per_order: int,
    records_per_file: int = RECORDS_PER_CHUNK,
    seed: int = 0,
) -> FileListing:
    """Write synthetic orders as XML, at most ``records_per_file`` per file; return the listing."""
    order_bytes = (
        _ORDER_BYTES + items_per_order * _ITEM_BYTES + tags_per_order * _TAG_BYTES
    )
    file_count = math.ceil(order_count / records_per_file)
    task_count = max(
        1,
        min(
            file_count, compute_task_count(spark, file_count, order_count * order_bytes)
        ),
    )
    orders_df = spark.range(order_count, numPartitions=task_count).select(
        assign_chunk_names(records_per_file).alias("file_name"),
        synthetic_order_xml(F.col("id"), items_per_order, tags_per_order, seed).alias(
            "record_xml"
        ),
        F.lit(start_tag(ORDER_ROOT)).alias("root_start_tag"),
    )
    listing = write_chunks(orders_df, output_folder)
    log.info(
        "%d orders in %d files of %d bytes in all",
        order_count,
        listing.count,
        listing.total_bytes,
    )
    return listing


def synthetic_order_xml(
    order_index: Column, items_per_order: int, tags_per_order: int, seed: int
) -> Column:
    """Return the XML for the order at ``order_index``, populating every field of the order layout.

    Each random value is derived from a hash of the seed and the value's position, so the output is
    deterministic across clusters and task retries.
    """

    def random_int(salt: str, bound: int, *indices: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), order_index, *indices), F.lit(bound)
        ).cast("int")

    def random_choice(salt: str, choices: tuple[str, ...], *indices: Column) -> Column:
        return F.get(F.lit(list(choices)), random_int(salt, len(choices), *indices))

    def random_date(salt: str, start_date: str, days: int) -> Column:
        return F.date_add(F.lit(start_date), random_int(salt, days)).cast("string")

    def build_array(count: int, build_element: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.array_repeat(F.lit(0), count), lambda _, index: build_element(index)
        )

    def build_item(index: Column) -> Column:
        quantity = random_int("quantity", 5, index) + 1
        price = random_int("price", 30_000, index) / 100
        return _make_struct(
            _ItemID=F.format_string("K%06d", random_int("item", 1_000_000, index)),
            _ProductName=F.format_string(
                "Product %d", random_int("product", 500, index)
            ),
            _Category=random_choice("category", _CATEGORIES, index),
            _Quantity=quantity,
            _UnitPrice=price.cast(MONEY),
            Discount=_make_struct(
                _Type=random_choice("discount", _DISCOUNT_TYPES, index),
                _VALUE=random_int("rebate", 20, index),
            ),
            Tax=(price * quantity / 10).cast(MONEY),
        )

    customer_id = random_int("customer", 1_000_000)
    address = _make_struct(
        Street=F.format_string("%d Mill Lane", random_int("street", 999) + 1),
        City=F.lit("Sampleton"),
        State=random_choice("state", _STATES),
        ZipCode=F.format_string("%05d", random_int("zip", 100_000)),
        Country=F.lit("Examplia"),
    )
    record = _make_struct(
        _OrderID=order_index + 1,
        _OrderDate=random_date("date", "2024-03-01", 31),
        _Status=random_choice("status", _STATUSES),
        Customer=_make_struct(
            _CustomerID=F.format_string("U%09d", customer_id),
            _Name=F.format_string("Buyer %d", customer_id),
            _Email=F.format_string("buyer%d@mail.example", customer_id),
            _MemberSince=random_date("member", "2020-01-01", 1000),
        ),
        ShippingAddress=address,
        BillingAddress=address,
        OrderItems=_make_struct(Item=build_array(items_per_order, build_item)),
        Payment=_make_struct(
            _PaymentMethod=F.lit("Card"),
            _CardType=F.lit("Testcard"),
            _LastFourDigits=F.format_string("%04d", random_int("card", 10_000)),
            _Amount=(random_int("amount", 100_000) / 100 + 1).cast(MONEY),
        ),
        Notes=F.lit("load test"),
        Tags=_make_struct(
            Tag=build_array(tags_per_order, lambda n: F.format_string("label-%d", n))
        ),
    )
    return F.to_xml(record, {"rowTag": ORDERS.row_tag, "indent": ""})


def _make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
