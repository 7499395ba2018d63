"""Build JSON and SOAP screening engine requests from validated message files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from ledgersift.functions.text import WHITESPACE, null_to_empty
from ledgersift.operators.numbering import add_row_numbers
from ledgersift.runtime import concurrently, materialize
from ledgersift.sources.codebook import CodeBook
from ledgersift.sources.folders import JSON_RECORDS
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUESTS, SET_ASIDE = "requests", "set_aside"
BATCH_SIZE = 1000

MT_TERMINATOR = "-}"
SOAP_NAMESPACE = "http://schemas.xmlsoap.org/soap/envelope/"
_CDATA_END = "]]>"
# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


@dataclass(frozen=True)
class JsonRequests:
    """Build JSON requests for XML (MX) messages. Requires ``branch_no`` from :func:`route_files`."""

    reference_suffix: str = "0"
    source_id: str = "MX"
    channel: str = "MX"
    message_type_code: str = "pacs.008.001.08"

    def __call__(self, files: DataFrame) -> DataFrame:
        reference_no = concat("reference", lit(self.reference_suffix))
        fields = {
            "SourceId": lit(self.source_id),
            "Channel": lit(self.channel),
            "ReferenceNo": reference_no,
            "BankNo": col("bank_no"),
            "BranchNo": null_to_empty("branch_no"),
            "MessageTypeCode": lit(self.message_type_code),
            "RawMessage": col("body"),
        }
        payload = to_json(
            struct(*(value.alias(name) for name, value in fields.items()))
        )
        return files.select(
            "file_name",
            reference_no.alias("reference_no"),
            "bank_no",
            "branch_no",
            "seq_no",
            "batch_no",
            payload.alias("payload"),
        )


@dataclass(frozen=True)
class SoapRequests:
    """Build SOAP requests for text (MT) messages.

    Each message is trimmed and its terminator is appended if missing. Control characters that are
    invalid in XML are replaced with spaces in the payload.
    """

    reference_suffix: str = "003"
    action_code: str = "SCAN"
    branch_no: str = "0001"
    channel: str = "PAYMENT"
    message_type_code: str = "MT"
    source_id: str = "REPLAY"
    namespace: str = "urn:ledgersift:screening"

    def __call__(self, files: DataFrame) -> DataFrame:
        text = btrim("body", lit(WHITESPACE))
        terminator = when(text.endswith(MT_TERMINATOR), "").otherwise(MT_TERMINATOR)
        prepared = files.select(
            "file_name",
            concat("reference", lit(self.reference_suffix)).alias("reference_no"),
            "seq_no",
            "batch_no",
            concat(text, terminator).alias("message"),
            (~text.contains(_CDATA_END)).alias("as_cdata"),
            "bank_no",
        )
        return prepared.withColumn("payload", self._envelope()).drop("bank_no")

    def _envelope(self) -> Column:
        cdata = concat(lit("<![CDATA["), "message", lit(_CDATA_END))
        fields = {
            "ActionCode": _escape_xml(lit(self.action_code)),
            "BankNo": _escape_xml(col("bank_no")),
            "BranchNo": _escape_xml(lit(self.branch_no)),
            "Channel": _escape_xml(lit(self.channel)),
            "Message": when(col("as_cdata"), cdata).otherwise(
                _escape_xml(col("message"))
            ),
            "MessageTypeCode": _escape_xml(lit(self.message_type_code)),
            "ReferenceNumber": _escape_xml(col("reference_no")),
            "SourceID": _escape_xml(lit(self.source_id)),
        }
        params = _xml_element(
            "Params", *(_xml_element(name, value) for name, value in fields.items())
        )
        request = _xml_element(
            "SubmitRequest", params, extra=f" xmlns={quoteattr(self.namespace)}"
        )
        body = _xml_element("soap:Body", request)
        envelope = _xml_element(
            "soap:Envelope", body, extra=f' xmlns:soap="{SOAP_NAMESPACE}"'
        )
        document = concat(lit('<?xml version="1.0" encoding="utf-8"?>'), envelope)
        return regexp_replace(document, _INVALID_XML_CHARS, " ")


def route_files(files: DataFrame, codebook: CodeBook) -> DataFrame:
    """Look up ``branch_no`` by each file's bank and mark valid files with no route as UNROUTED."""
    routes = codebook.labels("ROUTE", "bank_no", "branch_no").withColumn(
        "has_route", lit(True)
    )
    status = expr("if(status = 'OK' AND has_route IS NULL, 'UNROUTED', status)")
    return (
        files.join(routes, "bank_no", "left")
        .withColumn("status", status)
        .drop("has_route")
    )


def filter_by_message_type(
    files: DataFrame, message_types: DataFrame, pattern: str
) -> DataFrame:
    """Filter a folder of mixed messages to the files whose ``message_type`` is LIKE ``pattern``."""
    return files.join(
        message_types.filter(col("message_type").like(pattern)),
        "file_name",
        "left_semi",
    )


def assign_batches(files: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``seq_no``, ordered by file name, and a ``batch_no`` for every ``batch_size`` files."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one message")
    numbered = add_row_numbers(files, ["file_name"], "seq_no")
    return numbered.withColumn("batch_no", expr(f"(seq_no - 1) DIV {batch_size:d} + 1"))


def publish_requests(
    files: DataFrame,
    request_builder: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Publish requests for valid files as batched JSON records, and rejected files with a reason.

    Only file names go through the global sort. An output file contains any number of complete
    batches, each written as consecutive lines.
    """
    statuses = materialize(files.select("file_name", "status"))
    rejected = statuses.filter("status <> 'OK'").withColumnRenamed("status", "reason")
    batch_assignments = assign_batches(
        statuses.filter("status = 'OK'").drop("status"), batch_size
    )
    # Valid files are never empty; the explicit filter avoids a second scan for zero-byte files.
    valid_files = (
        files.filter("body <> ''")
        .join(batch_assignments, "file_name")
        .repartition("batch_no")
    )
    requests = request_builder(valid_files.sortWithinPartitions("seq_no"))
    with warehouse.publish() as publication:
        requests_result, rejected_result = concurrently(
            warehouse.spark,
            partial(publication.replace, REQUESTS, requests, JSON_RECORDS),
            partial(publication.replace, SET_ASIDE, rejected),
        )
    log.info(
        "prepared %d requests and set aside %d files",
        requests_result.count,
        rejected_result.count,
    )


def _escape_xml(text: Column) -> Column:
    """Escape XML special characters, plus CR, which parsers would normalize to a line feed."""
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        text = replace(text, lit(character), lit(entity))
    return text


def _xml_element(name: str, *content: Column, extra: str = "") -> Column:
    return concat(lit(f"<{name}{extra}>"), *content, lit(f"</{name}>"))
