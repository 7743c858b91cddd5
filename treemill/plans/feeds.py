"""Built-in feed definitions, with their layouts and target tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from treemill.plans.layout import Layout
from treemill.plans.mapping import MAIN_TABLE, TableSpec

TEXT = StringType()
MONEY = DecimalType(18, 2)

ORDER_ROOT = "Orders"
CANCELLED = "Cancelled"
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Feed:
    """A record type delivered by source systems."""

    name: str
    row_tag: str
    business_key: str
    layout: Layout | None = None
    at_least_once: bool = False
    """Whether ingestion may write duplicate rows."""


_ADDRESS = {
    "Street": TEXT,
    "City": TEXT,
    "State": TEXT,
    "ZipCode": TEXT,
    "Country": TEXT,
}
_ITEM = {
    "_ItemID": TEXT,
    "_ProductName": TEXT,
    "_Category": TEXT,
    "_Quantity": IntegerType(),
    "_UnitPrice": MONEY,
    "Discount": {"_Type": TEXT, "_VALUE": MONEY},
    "Tax": MONEY,
}
ITEM_LAYOUT = Layout.of("Item", _ITEM)
ORDER_LAYOUT = Layout.of(
    "Order",
    {
        "_OrderID": LongType(),
        "_OrderDate": DateType(),
        "_Status": TEXT,
        "Customer": {
            "_CustomerID": TEXT,
            "_Name": TEXT,
            "_Email": TEXT,
            "_MemberSince": DateType(),
        },
        "ShippingAddress": _ADDRESS,
        "BillingAddress": _ADDRESS,
        "OrderItems": {"Item": [_ITEM]},
        "Payment": {
            "_PaymentMethod": TEXT,
            "_CardType": TEXT,
            "_LastFourDigits": TEXT,
            "_Amount": MONEY,
        },
        "Notes": TEXT,
        "Tags": {"Tag": [TEXT]},
    },
)

TRANSACTION_LAYOUT = Layout.of(
    "Transaction",
    {
        "_TransactionID": TEXT,
        "_Timestamp": TimestampType(),
        "Account": {"_AccountNumber": TEXT, "_AccountType": TEXT},
        "Amount": {"_Currency": TEXT, "_VALUE": MONEY},
        "TransactionType": TEXT,
        "Merchant": {"Name": TEXT, "MerchantID": TEXT, "Category": TEXT},
        "Tags": {"Tag": [TEXT]},
        "OptionalField": TEXT,
    },
)

_VISIT = {
    "_VisitID": TEXT,
    "_VisitDate": DateType(),
    "Diagnosis": {"_Code": TEXT, "_VALUE": TEXT},
    "Prescriptions": {
        "Prescription": [{"_DrugName": TEXT, "_Dosage": TEXT, "_Frequency": TEXT}]
    },
}
PATIENT_LAYOUT = Layout.of(
    "Patient",
    {
        "_PatientID": TEXT,
        "_DateOfBirth": DateType(),
        "PersonalInfo": {"FirstName": TEXT, "LastName": TEXT, "Gender": TEXT},
        "Visits": {"Visit": [_VISIT]},
    },
)

ORDERS = Feed("order", "Order", "_OrderID", ORDER_LAYOUT)
TRANSACTIONS = Feed(
    "transaction",
    "Transaction",
    "_TransactionID",
    TRANSACTION_LAYOUT,
    at_least_once=True,
)
PATIENTS = Feed("patient", "Patient", "_PatientID", PATIENT_LAYOUT)
CATALOG = Feed("catalog", "Record", "_ID")

FEEDS = (ORDERS, TRANSACTIONS, PATIENTS, CATALOG)
LAYOUTS = {feed.row_tag: feed.layout for feed in FEEDS if feed.layout}

# Standard order mapping: the table and column names that downstream consumers expect, with the
# source path for each column.
ORDER_MAIN = TableSpec(
    MAIN_TABLE,
    {
        "id": "record_id",
        "ingestion_timestamp": "ingestion_timestamp",
        "source_file": "source_file",
        "order_id": "_OrderID",
        "order_date": "_OrderDate",
        "status": "_Status",
        "customer_id": "Customer._CustomerID",
        "customer_name": "Customer._Name",
        "customer_email": "Customer._Email",
        "customer_member_since": "Customer._MemberSince",
        "payment_method": "Payment._PaymentMethod",
        "payment_card_type": "Payment._CardType",
        "payment_last_four": "Payment._LastFourDigits",
        "payment_amount": "Payment._Amount",
        "notes": "Notes",
        "shipping_street": "ShippingAddress.Street",
        "shipping_city": "ShippingAddress.City",
        "shipping_state": "ShippingAddress.State",
        "shipping_zip": "ShippingAddress.ZipCode",
        "shipping_country": "ShippingAddress.Country",
        "billing_street": "BillingAddress.Street",
        "billing_city": "BillingAddress.City",
        "billing_state": "BillingAddress.State",
        "billing_zip": "BillingAddress.ZipCode",
        "billing_country": "BillingAddress.Country",
    },
)
ORDER_ITEMS = TableSpec(
    "order_item_table",
    {
        "parent_id": "record_id",
        "item_id": "OrderItems.Item._ItemID",
        "product_name": "OrderItems.Item._ProductName",
        "category": "OrderItems.Item._Category",
        "quantity": "OrderItems.Item._Quantity",
        "unit_price": "OrderItems.Item._UnitPrice",
        "discount_type": "OrderItems.Item.Discount._Type",
        "discount_value": "OrderItems.Item.Discount._VALUE",
        "tax": "OrderItems.Item.Tax",
    },
)
ORDER_TAGS = TableSpec("tags_table", {"parent_id": "record_id", "tag": "Tags.Tag"})
ORDER_TABLES = (ORDER_MAIN, ORDER_ITEMS, ORDER_TAGS)

TRANSACTION_MAIN = TableSpec(
    "transactions",
    {
        "record_id": "record_id",
        "transaction_id": "_TransactionID",
        "transaction_time": "_Timestamp",
        "account_number": "Account._AccountNumber",
        "account_type": "Account._AccountType",
        "amount": "Amount._VALUE",
        "currency": "Amount._Currency",
        "transaction_type": "TransactionType",
        "merchant_name": "Merchant.Name",
        "merchant_id": "Merchant.MerchantID",
        "merchant_category": "Merchant.Category",
        "optional_field": "OptionalField",
    },
)
TRANSACTION_TAGS = TableSpec(
    "transaction_tags",
    {
        "parent_id": "record_id",
        "transaction_id": "_TransactionID",
        "tag_value": "Tags.Tag",
    },
    positions=("tag_no",),
    row_id="child_id",
    container="Tags",
)
TRANSACTION_TABLES = (TRANSACTION_MAIN, TRANSACTION_TAGS)

PATIENT_MAIN = TableSpec(
    "patients",
    {
        "record_id": "record_id",
        "patient_id": "_PatientID",
        "date_of_birth": "_DateOfBirth",
        "first_name": "PersonalInfo.FirstName",
        "last_name": "PersonalInfo.LastName",
        "gender": "PersonalInfo.Gender",
    },
)
PATIENT_VISITS = TableSpec(
    "visits",
    {
        "parent_id": "record_id",
        "patient_id": "_PatientID",
        "visit_id": "Visits.Visit._VisitID",
        "visit_date": "Visits.Visit._VisitDate",
        "diagnosis_code": "Visits.Visit.Diagnosis._Code",
        "diagnosis_text": "Visits.Visit.Diagnosis._VALUE",
    },
    positions=("visit_no",),
    row_id="child_id",
)
# Visit IDs are not unique even within a patient, so (record_id, visit_no) is the visit join key.
PATIENT_PRESCRIPTIONS = TableSpec(
    "prescriptions",
    {
        "record_id": "record_id",
        "visit_id": "Visits.Visit._VisitID",
        "drug_name": "Visits.Visit.Prescriptions.Prescription._DrugName",
        "dosage": "Visits.Visit.Prescriptions.Prescription._Dosage",
        "frequency": "Visits.Visit.Prescriptions.Prescription._Frequency",
    },
    positions=("visit_no", "prescription_no"),
    row_id="child_id",
)
PATIENT_TABLES = (PATIENT_MAIN, PATIENT_VISITS, PATIENT_PRESCRIPTIONS)
