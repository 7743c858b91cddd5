"""A small warehouse of awkward rows. All of it, the damage included, is made up for the tests."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.model import BOM

XML_HEADER = '<?xml version="1.0" encoding="UTF-8"?>\n'

FULL_ORDER = """<Order OrderID="1" OrderDate="2024-03-01" Status="Shipped">
  <Customer CustomerID="U1" Name="A &amp; B" Email="a@mail.example" MemberSince="2020-02-29"/>
  <ShippingAddress><Street>1 Way</Street><City>Tōkyō 📦</City><State>NOR</State>
    <ZipCode>00123</ZipCode><Country>X</Country></ShippingAddress>
  <BillingAddress><City> padded </City></BillingAddress>
  <OrderItems>
    <Item ItemID="K1" ProductName="Pan" Category="Kitchen" Quantity="2" UnitPrice="1.005">
      <Discount Type="Fixed">5</Discount><Tax>.5</Tax></Item>
    <Item/>
    <Item Quantity="2147483647" UnitPrice="9999999999999999.99"><Discount>1e1</Discount></Item>
  </OrderItems>
  <Payment PaymentMethod="Card" CardType="T" LastFourDigits="0007" Amount=" 12.345 "/>
  <Notes>one<!-- c --> <?pi?><![CDATA[<two>]]> &#x33;\r\nfour</Notes>
  <Tags><Tag>a</Tag><Tag/><Tag> </Tag><Tag>a</Tag></Tags>
</Order>"""

WELL_FORMED_ORDERS = [
    FULL_ORDER,
    FULL_ORDER.replace("\n  <", "\n\t<").replace('"', "'"),
    FULL_ORDER.replace("Shipped", "shipped"),
    "<Order/>",
    '<Order OrderID="+02" Status="Cancelled" />',
    '<Order\nOrderID = " 2 "\tStatus=" "></Order >',
    '<Order Note=\' OrderID="9"\' OrderID="3" Status="a>b">'
    '<Order OrderID="4"><Order/></Order></Order>',
    '<Order OrderID="5" orderid="6" STATUS="x"><notes>no</notes>'
    "<Notes>yes<![CDATA[ notes <tags>]]></Notes>"
    "<NOTES>no</NOTES><tags><Tag>no</Tag></tags><Tags>"
    '<tag>no</tag><Tag value="v">b</Tag></Tags></Order>',
    '<Order OrderID="7"><Notes>first</Notes><Tags><Tag>x</Tag></Tags><Notes/><Tags/></Order>',
    '<Order OrderID="8" Status="New"><Notes VALUE="v"> a <b>bold</b> <i/>c</Notes>'
    '<Customer CustomerID="u1"/></Order>',
    '<Order OrderID="9223372036854775808" OrderDate="2024-02-30">'
    '<Payment Amount="$1,204.50"/><OrderItems>'
    '<Item Quantity="1.0" UnitPrice="1e16"><Tax>N/A</Tax>'
    "<Tax>NaN</Tax></Item></OrderItems></Order>",
    '<Order OrderID="10"><Status>Open</Status><OrderItems><Item Category=""><Category>A</Category>'
    '<Category>B</Category></Item><Item ProductName="p">'
    "<ProductName>q</ProductName></Item></OrderItems></Order>",
    '<Order OrderID="11" Status="Open" xmlns="urn:a" p:x="1">'
    "<!-- </Order> --><![CDATA[<Order>]]><p:Notes>n</p:Notes>"
    '<Customer CustomerID="U1"/><OrderItems>'
    '<Item Quantity="-3" UnitPrice="-0.005"/></OrderItems></Order>',
    '<Order OrderID="12" Status="a&#10;b\tc"><Notes>\N{NO-BREAK SPACE}</Notes>'
    "<Tags><Tag>null</Tag></Tags></Order>",
    '<Order OrderID="100" Status="Open"><OrderItems><Item/></OrderItems></Order>',
]
CORRUPT_ORDERS = [
    '<Order OrderID="20"><Memo>nuts & bolts</Memo></Order>',
    '<Order OrderID="21"><Memo>1 < 2</Memo></Order>',
    '<Order OrderID="22"><Memo>a&nbsp;b</Memo></Order>',
    '<Order OrderID="23"><Memo>x</Remark></Order>',
    '<Order OrderID="24"><Memo a="1" a="2"/></Order>',
    '<Order OrderID="25"><Memo a=1/></Order>',
    '<Order OrderID="26"><Memo>\x0b</Memo></Order>',
    f'<Order OrderID="27"><Memo>{chr(0xFFFF)}</Memo></Order>',
    '<Order OrderID="28"><!-- a -- b --></Order>',
    '<Order OrderID="29"><notes>x</Notes></Order>',
    '<Order OrderID="30" Note="a<b"><Notes>x</Notes></Order>',
]
INVALID_ORDER_FRAGMENTS = [
    "",
    " ",
    "<Orders/>",
    "<order/>",
    '<Order OrderID="40"><Notes>cut',
    '<Order OrderID="41"></Order><Order OrderID="42"></Order>',
    '<Order OrderID="43"></Order>tail',
    '<Order OrderID="44"></Order><!-- c -->',
    '<Order OrderID="45"/><Other/>',
    f'{XML_HEADER}<Order OrderID="46"/>',
    f'{BOM}<Order OrderID="47"/>',
]

ORDERS_WITH_ENVELOPE = """<Orders Source=" é&amp;&#13;" Version="1.10" Exported="2024-03-01T10:00:00+01:00">
  <OrderHeader><Contact>first</Contact></OrderHeader>
  <OrderGroup No="1"><Order OrderID="1"><OrderHeader><Contact>no</Contact></OrderHeader></Order>
    <OrderGroup No="x"><Order OrderID="2"/></OrderGroup><Box><Order OrderID="3"/></Box>
    <OrderGroup No="9"/><Order OrderID="4"/></OrderGroup>
  <Order OrderID="5"/>
  <OrderHeader><Contact>a</Contact><Contact> <![CDATA[<b>]]>\r\n<i>no</i> <!-- c -->&#x41;</Contact>
  </OrderHeader>
</Orders>"""

ORDER_FILES = [
    f'{XML_HEADER}<Orders a=\'1 "x"\' b="">'
    + "\n".join(WELL_FORMED_ORDERS)
    + "</Orders>\n",
    f"{BOM}{XML_HEADER}<!-- <Order> --><Orders><G>{FULL_ORDER}</G>"
    "<?p </Order> ?><G><Order/></G></Orders><!-- z -->",
    "<Orders>"
    + "".join(f'<Order OrderID="{n}"></Order>' for n in range(1201))
    + "</Orders>",
    XML_HEADER + FULL_ORDER,
    XML_HEADER + FULL_ORDER,
    ORDERS_WITH_ENVELOPE,
    ORDERS_WITH_ENVELOPE.replace("</Orders>", "<OrderHeader/></Orders>"),
    "",
    "not xml",
    "<Orders/>",
    "<Orders><Order/>",
    "<Orders><Order/></Orders><Orders/>",
    "<Order/><Order/>",
    "<Orders><Order/></Orders>text",
    "<Orders></Order><Order/></Orders>",
    f" {XML_HEADER}<Orders><Order/></Orders>",
    "<!DOCTYPE Orders><Orders><Order/></Orders>",
    "<Orders>"
    + "".join([WELL_FORMED_ORDERS[4], *CORRUPT_ORDERS, FULL_ORDER])
    + "</Orders>",
    f'<Orders>{FULL_ORDER}<Order OrderID="2"><OrderItems><Item ItemID="K9"/><Item Quan',
    '<Orders><Order/><Order OrderID="3',
    "<Orders><Order/><!-- <Order/>",
    '<Orders><Order OrderID="1"><Notes>a</Notes><Order OrderID="2">'
    '</Order><Order OrderID="3"/></Orders>',
]


def _nested_record(depth: int) -> str:
    inner = (
        f"<Components><Record/>{_nested_record(depth - 1)}</Components>"
        if depth
        else ""
    )
    return f'<Record ID="{depth}">{inner}<Name>level {depth}</Name></Record>'


CATALOG = [
    '<Record ID="007" Name="attr" Rev="x"><Name>a</Name><Alias>1</Alias><Code>01</Code><Alias/>'
    '<Price Currency="EUR">1</Price><Price>2.5</Price>'
    "<IsActive>true</IsActive><Stock> 4 </Stock></Record>",
    '<Record ID=" " xmlns:ext="urn:e"><ext:Grade>A</ext:Grade>'
    "<Grade>B</Grade><aux:Grade/><x:grade>c</x:grade>"
    "<IsActive> TRUE </IsActive><Listed>2024-01-01</Listed>"
    "<Seen>2024-01-01T00:00:00+01:00</Seen></Record>",
    '<Record><Package><Size><Width Unit="cm">3</Width><Height/></Size></Package>'
    '<Links><Link Href="h"/><Link/></Links><Blurb>a <Em>b</Em> c</Blurb><Empty/></Record>',
    '<Record><Depot Kind="k"><Town>t</Town><Shelf>1</Shelf>'
    "<Shelf>2</Shelf><Geo><Lat>1</Lat></Geo></Depot>"
    "<Origin> </Origin><Depot><Shelf>x</Shelf></Depot><Links/><Code>N/A</Code></Record>",
    '<Record><Components><Record ID="1"/></Components><Other><Record ID="no"/></Other>'
    '<Components><Record ID="1"><Name>p</Name><Name/>'
    "</Record><Name>no</Name></Components></Record>",
    '<Record id="lower"><name>lower</name><a.b>dotted</a.b><record_id>5</record_id><Größe>1</Größe>'
    "<Part><value>v</value><parent_id>p</parent_id></Part>"
    "<Part>own</Part><A_b>1</A_b><A><b>2</b></A></Record>",
    _nested_record(3),
    "<Record/>",
    "<Record>own text</Record>",
    "<Record><Lost>&</Lost></Record>",
]


def _catalog_file(encoding: str, records: list[str]) -> str:
    return f'<?xml version="1.0" encoding="{encoding}"?>\r\n<Records>{"".join(records)}</Records>'


NON_ASCII_RECORDS = ["<Record><Name>café</Name></Record>"]
CATALOG_FILES = [
    _catalog_file("UTF-8", CATALOG).encode(),
    _catalog_file("ISO-8859-1", NON_ASCII_RECORDS).encode("utf-8-sig"),
    (BOM + _catalog_file("UTF-16", CATALOG)).encode("utf-16-le"),
    (BOM + _catalog_file("UTF-16", ["<Record><Name>📦</Name></Record>"])).encode(
        "utf-16-be"
    ),
    _catalog_file("iso-8859-1", NON_ASCII_RECORDS).encode("latin-1"),
    _catalog_file("windows-1252", ["<Record><Name>€</Name></Record>"]).encode("cp1252"),
    _catalog_file("windows-1252", ["<Record><Gone>\x81</Gone></Record>"]).encode(
        "latin-1"
    ),
    _catalog_file("UTF-8", NON_ASCII_RECORDS).encode("latin-1"),
    _catalog_file("UTF-16", NON_ASCII_RECORDS).encode(),
    _catalog_file("KOI8-R", ["<Record/>"]).encode(),
    (BOM + "<Records/>").encode("utf-16-le") + b"\x00",
    b'<?xml-stylesheet encoding="x"?><Records><Record><Name>cut',
    b"",
]

TRANSACTIONS = [
    '<Transaction TransactionID="T1" Timestamp="2024-03-10T02:30:00"><Account AccountNumber="001" '
    'AccountType="A"/><Amount Currency="EUR">1.50</Amount>'
    "<TransactionType>FEE</TransactionType><Merchant>"
    "<Name>n</Name><MerchantID>m</MerchantID><Category>c</Category>"
    "</Merchant><Tags><Tag>x</Tag><Tag/></Tags>"
    "<OptionalField>o</OptionalField></Transaction>",
    '<Transaction TransactionID="T1" Timestamp="2024-03-10T03:30:00.000+01:00">'
    '<Account AccountNumber="001"/>'
    '<Amount Currency="EUR">1.5</Amount><TransactionType>FEE</TransactionType></Transaction>',
    '<Transaction TransactionID="T1" Timestamp="2024-03-10 02:30:00">'
    "<Amount>2</Amount><Tags/></Transaction>",
    '<Transaction TransactionID="T2" Timestamp=" ">'
    '<Amount Currency="EUR">N/A</Amount></Transaction>',
    '<Transaction TransactionID="T2" Timestamp=""><Amount Currency="EUR"/></Transaction>',
    '<Transaction Timestamp="2024-03-10T02:30:00.123456Z"><Tags><Tag>y</Tag></Tags></Transaction>',
    '<Transaction TransactionID="T3"><Tags>',
]

PATIENTS = [
    '<Patient PatientID="H1" DateOfBirth="1929-04-05"><PersonalInfo>'
    "<FirstName>F</FirstName><LastName>L</LastName>"
    '<Gender>X</Gender></PersonalInfo><Visits><Visit VisitID="E1">'
    "<Diagnosis>text only</Diagnosis><Prescriptions/>"
    '</Visit><Visit VisitID="E1" VisitDate="2024-01-02">'
    '<Diagnosis Code="D"/><Prescriptions><Prescription '
    'DrugName="d" Dosage="1" Frequency="f"/><Prescription/>'
    "</Prescriptions></Visit><Visit/></Visits></Patient>",
    '<Patient PatientID="H1" DateOfBirth="1500-01-01"><Visits/></Patient>',
    '<Patient DateOfBirth="0000-00-00"/>',
    "<Patient><Visits><Visit></Visits></Patient>",
]


def _table(**columns: str) -> list[dict]:
    return [{"column": name, "source": source} for name, source in columns.items()]


MAPPINGS = {
    "plain": (
        "Order",
        {
            "main_table": _table(id="record_id", day="_OrderDate"),
            "t": _table(t="Tags.Tag"),
        },
    ),
    "../odd name": (
        "Order",
        {
            "main_table": _table(
                **{
                    "Order_ID": "Notes",
                    "a.b `c`": "_Status",
                    "A": "Notes",
                    "a": "source_file",
                }
            ),
            "_x/*": _table(at="ingestion_timestamp"),
        },
    ),
    "keyed": ("Order", {"main_table": _table(order_id="Notes")}),
    "listed": ("Order", {"main_table": _table(tax="OrderItems.Item.Tax")}),
    "faults": (
        "Order",
        {
            "a": {},
            "b": [],
            "c": [{"column": "x", "source": None}],
            "d": _table(x="Notes") * 2,
            "e": _table(x="Notes._VALUE"),
            "f": _table(x="Customer"),
            "g": _table(x="Tags.Tag", y="OrderItems.Item.Tax"),
        },
    ),
    "deep": (
        "Patient",
        {
            "m": _table(
                d="Visits.Visit.Prescriptions.Prescription._DrugName",
                v="Visits.Visit._VisitID",
            )
        },
    ),
    "bank": (
        "Transaction",
        '{"t": [], "t": [{"column": "a", "source": "Amount._VALUE", "extra": 1}]}',
    ),
    "nothing": ("Order", {}),
    "no layout": ("Record", {}),
    "list": ("Record", []),
    "constant": ("Order", '{"a": NaN}'),
    "cut": ("Order", "{"),
}

_FEBRUARY = datetime(2024, 2, 20, tzinfo=UTC)
_MARCH = datetime(2024, 3, 1, tzinfo=UTC)
_AMOUNTS = [
    "1.005",
    "-5.00",
    "$1,204.50",
    "12e1",
    "N/A",
    None,
    "",
    " 7 ",
    "1d",
    "NaN",
    "1e400",
    "1.2.3",
]


def _stored_orders() -> list[dict]:
    rows = [
        {
            "id": n,
            "ingestion_timestamp": _FEBRUARY + timedelta(days=n * 7 % 4),
            "source_file": f"f{n % 3}",
            "order_id": [1, 1, None, None, 50, 50, 2, 3][n % 8],
            "order_date": [
                date(2024, 2, 1),
                None,
                date(2024, 2, 2),
                date(2024, 2, 1),
                None,
            ][n % 5],
            "status": ["Open", None, "open"][n % 3],
            "customer_id": ["U1", "U1", None, ""][n % 4],
            "payment_amount": amount,
            "notes": ["<b> & 'q'\r\n\x01", " \x02 ", None][n % 3],
            "shipping_state": ["NOR", "nor", None, "SOU", "WES", "EAS"][n % 6],
        }
        for n, amount in enumerate(_AMOUNTS)
    ]
    late_order = {
        "id": 99,
        "ingestion_timestamp": _MARCH + timedelta(days=60),
        "source_file": "f",
        "order_id": 100,
    }
    return [
        *rows,
        rows[0],
        rows[0],
        rows[2],
        late_order,
        {**late_order, "id": 98, "order_id": None},
    ]


def _stored_items() -> list[dict]:
    base_item = {
        "item_id": "K",
        "quantity": 2**31 - 1,
        "unit_price": Decimal("9" * 16 + ".99"),
        "tax": Decimal("1.00"),
    }
    rows = [
        {"child_id": 3, "parent_id": 0, **base_item},
        {"child_id": 2, "parent_id": 0, **base_item, "discount_value": Decimal("0.00")},
        {"child_id": 4, "parent_id": 1},
        {"child_id": 5, "parent_id": 5, "product_name": " "},
        {"child_id": 6, "parent_id": 77, "discount_type": "Fixed"},
        {"child_id": 7, "parent_id": 99, "quantity": 0},
        {"child_id": 8, "parent_id": 2, "category": "c"},
    ]
    return [*rows, rows[0], rows[2], rows[4]]


def _stored_tags() -> list[dict]:
    rows = [
        (2, 0, "b"),
        (1, 0, "b"),
        (1, 0, "b"),
        (3, 4, None),
        (4, 78, None),
        (5, 99, ""),
        (6, 5, "<t>"),
    ]
    return [dict(zip(("child_id", "parent_id", "tag"), row)) for row in rows]


def _arrival_metadata(n: int) -> dict:
    return {
        "sender": [None, "s", "S"][n % 3],
        "received_at": _MARCH + timedelta(hours=n // 2 * 173 % 700),
    }


def _records(texts: list[str]) -> list[dict]:
    source_files = [
        "d/part-00001.xml",
        "d/part-00006.xml",
        "part-00005.xml",
        "d/xpart-00002.xml",
        "d/part-00002.xml\n",
    ]
    return [
        {
            "record_id": n,
            "source_file": source_files[n % 5],
            "record_no": n % 2 + 1,
            "record_xml": text,
            **_arrival_metadata(n),
        }
        for n, text in enumerate(texts)
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return the rows for each table. Columns missing from a row are null."""
    transactions = _records(TRANSACTIONS)
    regions = {"NOR": "North / East", "SOU": None, "WES": "", "EAS": "007"}
    return {
        "order_files": [
            {"file_id": n, "file_text": t, **_arrival_metadata(n)}
            for n, t in enumerate(ORDER_FILES)
        ],
        "catalog_files": [
            {"file_id": n, "file_bytes": b, **_arrival_metadata(n)}
            for n, b in enumerate(CATALOG_FILES)
        ],
        "order_records": _records(
            [
                *WELL_FORMED_ORDERS,
                f"\n {FULL_ORDER}\t",
                *CORRUPT_ORDERS,
                *INVALID_ORDER_FRAGMENTS,
            ]
        ),
        "transaction_records": [*transactions, transactions[0], transactions[-1]],
        "patient_records": _records(PATIENTS),
        "catalog_records": _records(CATALOG),
        "stored_orders": _stored_orders(),
        "stored_items": _stored_items(),
        "stored_tags": _stored_tags(),
        "customer_accounts": [
            {"customer_id": "U1"},
            {"customer_id": "U2", "segment": "s"},
        ],
        "state_regions": [
            {"state_code": k, "state_name": k.title(), "region_name": v}
            for k, v in regions.items()
        ],
        "mapping_files": [
            {
                "mapping_name": name,
                "row_tag": tag,
                "mapping_json": m if isinstance(m, str) else json.dumps(m),
            }
            for name, (tag, m) in MAPPINGS.items()
        ],
        "documents": [
            {"doc_id": n, "text": t}
            for n, t in enumerate([None, "", '&amp; <a b="\'">\x00'])
        ],
    }
