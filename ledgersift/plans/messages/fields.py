"""Parse raw MT103 text and pacs.008 XML into the fields used for screening."""

from __future__ import annotations

from collections.abc import Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    trim,
    when,
)

# Maps each text field to its MT103 tag and its path relative to a pacs.008 credit transfer element.
TEXT_FIELDS = {
    "payment_ref": ("20", "PmtId/EndToEndId"),
    "debtor": ("50K", "Dbtr/Nm"),
    "creditor_agent": ("57D", "CdtrAgt/FinInstnId/Nm"),
    "creditor": ("59", "Cdtr/Nm"),
    "remittance": ("70", "RmtInf/Ustrd"),
}
VALUE_COLUMNS = (
    "payment_ref currency amount debtor creditor_agent creditor remittance".split()
)

_LINE_START_PATTERN = r"(?<![^\r\n])"
_TAG_PATTERN = r":[0-9]{2}[A-Z]?:"


def parse_message_fields(messages: DataFrame) -> DataFrame:
    """Parse each message with a non-null body into a ``readable`` flag and the ``VALUE_COLUMNS``.

    Whitespace is collapsed, and the first occurrence of a repeated field is used. Missing, empty or
    unparseable values are null. Malformed XML, text with no field tags and unsupported message types
    are flagged as not readable, with all values null.
    """
    body = make_valid_utf8("body")
    message_type = col("message_type")
    is_mt103 = (message_type == "MT103") & body.rlike(
        _LINE_START_PATTERN + _TAG_PATTERN
    )
    xml_body = when(message_type == "pacs.008", body)
    parsed = when(is_mt103, _parse_text_body(body)).otherwise(_parse_xml_body(xml_body))
    parsed_messages = messages.filter("body IS NOT NULL").select(
        "message_key", "message_type", explode(array(parsed)).alias("parsed")
    )
    is_readable = isnotnull("parsed").alias("readable")
    return parsed_messages.select(
        "message_key", "message_type", is_readable, "parsed.*"
    )


def _parse_text_body(body: Column) -> Column:
    def extract_field(tag: str) -> Column:
        pattern = rf"(?s){_LINE_START_PATTERN}:{tag}:(.*?)(?:{_LINE_START_PATTERN}(?:{_TAG_PATTERN}|-\}})|\z)"
        return _normalize_whitespace(regexp_extract(body, pattern, 1))

    settlement = extract_field("32A")
    texts = {name: extract_field(tag) for name, (tag, _) in TEXT_FIELDS.items()}
    currency = substring(settlement, 7, 3)
    amount = substr(settlement, lit(10))
    return _to_struct(
        {
            **texts,
            "currency": _normalize_whitespace(currency),
            "amount": _parse_amount(amount, ","),
        }
    )


def _parse_xml_body(body: Column) -> Column:
    """Extract the fields of the first credit transfer, or null if the body is not well-formed XML.

    Spark's XPath functions fail the job on a single malformed body, and ``from_xml`` can neither find
    an element at arbitrary depth nor concatenate text split by a comment. Instead, each body is parsed
    once with Expat, which does not fetch external entities and rejects unbounded entity expansion.
    """
    paths = {"amount": "IntrBkSttlmAmt"} | {
        name: path for name, (_, path) in TEXT_FIELDS.items()
    }
    any_namespace_paths = ["{*}" + path.replace("/", "/{*}") for path in paths.values()]

    def parse_document(document: str | None) -> list[str | None] | None:
        wrapper = ElementTree.Element("holder")
        try:
            wrapper.append(ElementTree.fromstring(document or ""))
        except ElementTree.ParseError:
            return None
        transfer = wrapper.find(".//{*}CdtTrfTxInf")
        elements = [
            None if transfer is None else transfer.find(path)
            for path in any_namespace_paths
        ]
        texts = [
            None if element is None else "".join(element.itertext())
            for element in elements
        ]
        return [*texts, None if elements[0] is None else elements[0].get("Ccy")]

    @arrow_udf("array<string>")
    def extract_xml_values(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_document, documents.to_pylist()), pa.list_(pa.string())
        )

    raw_values = extract_xml_values(body)
    values = {
        name: _normalize_whitespace(raw_values[i])
        for i, name in enumerate([*paths, "currency"])
    }
    return when(
        raw_values.isNotNull(),
        _to_struct(values | {"amount": _parse_amount(values["amount"], ".")}),
    )


def _to_struct(values: Mapping[str, Column]) -> Column:
    return struct(*(values[name].alias(name) for name in VALUE_COLUMNS))


def _normalize_whitespace(text: Column) -> Column:
    return nullif(trim(regexp_replace(text, r"[ \t\r\n]+", " ")), lit(""))


def _parse_amount(text: Column, decimal_separator: str) -> Column:
    number = regexp_extract(
        text, rf"\A\s*([+-]?[0-9]*[{decimal_separator}]?[0-9]*)\s*\z", 1
    )
    return replace(number, lit(decimal_separator), lit(".")).try_cast("decimal(18,2)")
