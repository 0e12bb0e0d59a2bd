"""Parse a single record from XML that may be malformed.

Spark's ``xpath`` functions fail the whole job on one bad document and reparse it for each
field, and ``from_xml`` cannot find an element at arbitrary depth or take the first match among
several names. This module uses an Arrow UDF instead, which parses each document once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def make_record_parser(
    record_tag: str, fields: Mapping[str, Sequence[str]]
) -> Callable[[str | None], dict | None]:
    """Build a parser that returns ``has_record`` and the fields, or None for malformed XML.

    The record is the first element whose local name is ``record_tag``, falling back to the root.
    Each field is the full text of the record's first child that matches one of the field's tag
    names, ignoring case.
    """
    fields_by_tag: dict[str, list[str]] = {}
    for field, tags in fields.items():
        for tag in tags:
            fields_by_tag.setdefault(tag.upper(), []).append(field)

    def local_name(element: ElementTree.Element) -> str:
        return element.tag.rpartition("}")[2]

    def parse_record(document: str | None) -> dict | None:
        try:
            root = ElementTree.fromstring(document or "")
        except ElementTree.ParseError:
            return None
        record = next(
            (element for element in root.iter() if local_name(element) == record_tag),
            None,
        )
        values = {"has_record": record is not None}
        for child in root if record is None else record:
            for field in fields_by_tag.get(local_name(child).upper(), ()):
                values.setdefault(field, "".join(child.itertext()))
        return values

    return parse_record


def parse_xml_record(
    text: Column, record_tag: str, fields: Mapping[str, Sequence[str]]
) -> Column:
    """Parse a column of XML documents into a struct using ``make_record_parser``."""
    parse_record = make_record_parser(record_tag, fields)
    result_type = pa.struct(
        {"has_record": pa.bool_(), **dict.fromkeys(fields, pa.string())}
    )

    @F.arrow_udf(
        ", ".join(["has_record boolean", *(f"{field} string" for field in fields)])
    )
    def read_xml(documents: pa.Array) -> pa.Array:
        return pa.array(map(parse_record, documents.to_pylist()), result_type)

    return read_xml(text)
