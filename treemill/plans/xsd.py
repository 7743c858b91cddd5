"""Export a layout as an XML Schema (XSD) to use as a data contract with a feed's producers."""

from __future__ import annotations

from collections.abc import Collection
from xml.etree.ElementTree import Element, SubElement, indent, tostring

from pyspark.sql.types import ArrayType, DataType, StructType

from treemill.plans.layout import OWN_TEXT, REST_FIELD, Layout, get_xpath_step

_NAMESPACE = "http://www.w3.org/2001/XMLSchema"

# XSD type for each Spark type supported in a layout.
_XSD_TYPES = {
    "string": "xs:string",
    "boolean": "xs:boolean",
    "integer": "xs:int",
    "long": "xs:long",
    "double": "xs:double",
    "decimal": "xs:decimal",
    "date": "xs:date",
    "timestamp": "xs:dateTime",
}
# Content type for attribute-only elements. XSD's built-in empty content model would also reject
# indentation whitespace.
_BLANK = "blank"


def build_xsd(layout: Layout, required_paths: Collection[str] = ()) -> str:
    """Build an XSD that allows only the layout's fields, with elements in layout order.

    Only array elements may repeat. Fields are optional unless listed in ``required_paths``.
    """
    schema = Element("xs:schema", {"xmlns:xs": _NAMESPACE})
    blank_type = SubElement(schema, "xs:simpleType", name=_BLANK)
    SubElement(
        SubElement(blank_type, "xs:restriction", base="xs:token"),
        "xs:length",
        value="0",
    )
    _add_type_definition(
        SubElement(schema, "xs:element", name=layout.row_tag),
        layout.schema,
        "",
        required_paths,
    )
    indent(schema)
    return tostring(schema, "unicode")


def _add_type_definition(
    element: Element, data_type: DataType, prefix: str, required_paths: Collection[str]
) -> None:
    if isinstance(data_type, ArrayType):
        element.set("maxOccurs", "unbounded")
        data_type = data_type.elementType
    if not isinstance(data_type, StructType):
        element.set("type", _XSD_TYPES[data_type.typeName()])
        return

    fields = {
        get_xpath_step(field): field for field in data_type if field.name != REST_FIELD
    }
    text_field = fields.pop(OWN_TEXT, None)
    children = {
        step: field for step, field in fields.items() if not step.startswith("@")
    }
    content = SubElement(element, "xs:complexType")
    if children:
        content.set("mixed", "true" if text_field else "false")
        sequence = SubElement(content, "xs:sequence")
        for step, field in children.items():
            min_occurs = "1" if prefix + field.name in required_paths else "0"
            child = SubElement(sequence, "xs:element", name=step, minOccurs=min_occurs)
            _add_type_definition(
                child, field.dataType, f"{prefix}{field.name}.", required_paths
            )
    else:
        base = _XSD_TYPES[text_field.dataType.typeName()] if text_field else _BLANK
        content = SubElement(
            SubElement(content, "xs:simpleContent"), "xs:extension", base=base
        )
    for step, field in fields.items():
        if step not in children:
            use = "required" if prefix + field.name in required_paths else "optional"
            xsd_type = _XSD_TYPES[field.dataType.typeName()]
            SubElement(
                content,
                "xs:attribute",
                name=step.removeprefix("@"),
                type=xsd_type,
                use=use,
            )
