"""Read web archives (WARC, ISO 28500) and parse their records into columns."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    get,
    inline,
    instr,
    lit,
    lower,
    nullif,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

from ledgersift.llm.frames import evaluate_once
from ledgersift.llm.tuples import map_tuples
from ledgersift.operators.rows import create_literal_df

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2

# Force one file per task: the scan neither splits files nor packs several into a partition.
_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
    str(1 << 50),
)

# Keep batches small because a single record can be several megabytes.
_RECORDS_PER_BATCH = 32

# Tracking parameters identify the traffic source, not the requested resource.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and ``-._~``), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"
_URL_PATTERN = r"(?is)^\s*<?https?://(?:[^/?#@]*@)?(?:www\.)?([^/?#>\s]+)([^?#>\s]*)(?:\?([^#>\s]*))?"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the archives at ``path``. A corrupt or truncated archive fails the job.

    Record boundaries can only be found from each record's Content-Length, so a single task streams
    each archive from the start. Archives may be uncompressed or gzipped, and of any size.
    """
    # The text reader decompresses by file extension and otherwise leaves the bytes unchanged.
    scan = _clone_session(spark, _NO_FILE_SPLIT_CONF).read.text(path, lineSep=LINE_END)
    lines = scan.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value)"
    )
    # The union belongs to the caller's session, while the scan keeps the cloned session's config.
    lines = create_literal_df(spark, [], "path string, size long, line binary").union(
        lines
    )
    return parse_records(
        map_tuples(lines, _split_archives, "record binary", _RECORDS_PER_BATCH)
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary column ``record``.

    The result has ``record_id, warc_type, url, date, profile, payload_digest, truncated`` from the
    WARC header and ``status, headers, payload`` from the enclosed HTTP response. Missing or
    malformed values are null.
    """

    def parse_fields(header_blocks: Column) -> Column:
        warc = get(header_blocks, 0)
        http = get(header_blocks, 1)

        def get_field(name: str) -> Column:
            raw_value = regexp_extract(warc, rf"(?im)^{name}:[ \t]*(.*)$", 1)
            return nullif(rtrim(raw_value), lit(""))

        status = regexp_extract(http, r"^HTTP/[0-9.]+ ([0-9]{3})", 1).try_cast("int")
        http_header_size = octet_length(http) + len(BLANK_LINE)
        payload_offset = octet_length(warc) + len(BLANK_LINE) + http_header_size
        payload_size = get_field("Content-Length").try_cast("int") - http_header_size
        columns = {
            "record_id": get_field("WARC-Record-ID"),
            "warc_type": lower(get_field("WARC-Type")),
            "url": get_field("WARC-Target-URI"),
            "date": get_field("WARC-Date").try_cast("timestamp"),
            "profile": get_field("WARC-Profile"),
            "payload_digest": get_field("WARC-Payload-Digest"),
            "truncated": get_field("WARC-Truncated").isNotNull(),
            "status": status,
            "headers": when(http.startswith("HTTP/"), _parse_headers(http)),
            "payload": when(
                http.startswith("HTTP/"),
                substr("record", payload_offset + 1, payload_size),
            ),
        }
        return struct(*(value.alias(name) for name, value in columns.items()))

    def split_header_blocks(header_text: Column) -> Column:
        warc = substring_index(header_text, BLANK_LINE, 1)
        http = substr(
            header_text.cast("binary"), octet_length(warc) + len(BLANK_LINE) + 1
        )
        return array(warc, http.cast("string"))

    header_blocks = evaluate_once(
        substring_index(col("record").cast("string"), BLANK_LINE, 2),
        split_header_blocks,
    )
    return records.select(inline(array(evaluate_once(header_blocks, parse_fields))))


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header ``name``, which must be given in lower case."""
    return get(F.filter(headers, lambda entry: lower(entry["name"]) == name), 0)[
        "value"
    ]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not an HTTP or HTTPS URL.

    The scheme, credentials, ``www.``, default ports, fragment and tracking parameters are removed.
    The host is lower-cased, an empty path becomes ``/`` and query parameters are sorted.
    Percent-encoding and dot segments are normalised as in RFC 3986, section 6.2.2.
    """
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    path = evaluate_once(path, _normalize_percent_encoding)
    query = evaluate_once(query, _normalize_percent_encoding)
    parameters = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN)
    )
    normalized_host = nullif(
        regexp_replace(lower(host), r"\.?(:80|:443)?$", ""), lit("")
    )
    query_suffix = evaluate_once(
        array_join(sort_array(parameters), "&"), _format_query_suffix
    )
    return concat(
        normalized_host, evaluate_once(path, _remove_dot_segments), query_suffix
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = upper(substring(part, 1, 3))
        decoded = unhex(substring(part, 2, 2)).cast("string")
        replacement = when(part.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded).otherwise(
            escape
        )
        return when(
            part.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"), overlay(part, replacement, 1, 3)
        ).otherwise(part)

    normalized = array_join(
        transform(split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape), ""
    )
    return when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        child = concat_ws("/", acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    # A trailing dot segment resolves to a path with a trailing slash.
    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    resolved = aggregate(segments, lit(""), apply_segment)
    return when(path.contains("/.") | (path == ""), resolved).otherwise(path)


def _format_query_suffix(query: Column) -> Column:
    return when(query == "", "").otherwise(concat(lit("?"), query))


def _parse_headers(header_block: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    lines = split(regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone the session with config ``overrides``, so that they do not affect other jobs."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over consecutive byte chunks of a file."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if size := self._current.readinto(buffer):
            return size
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _restore_line_endings(lines: Iterator[bytes], file_size: int) -> Iterator[bytes]:
    """Restore the line endings stripped by the text reader.

    The file size is the only way to tell whether the last line was terminated.
    """
    line_end = LINE_END.encode()
    remaining_bytes = file_size
    for index, line in enumerate(lines):
        chunk = line_end + line if index else line
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes == len(line_end):
        yield line_end


def _split_archives(lines: Iterable[tuple[str, int, bytes]]) -> Iterator[tuple[bytes]]:
    for (path, file_size), file_lines in groupby(lines, itemgetter(0, 1)):
        chunks = _restore_line_endings(map(itemgetter(2), file_lines), file_size)
        stream = io.BufferedReader(_ConcatenatedStream(chunks))
        records_read = 0
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        while header := stream.readline():
            if header.isspace():
                continue
            while not header.endswith(BLANK_LINE.encode()) and (
                line := stream.readline()
            ):
                header += line
            length_match = re.search(rb"(?im)^Content-Length:[ \t]*([0-9]+)", header)
            block = stream.read(int(length_match[1])) if length_match else b""
            if not (
                header.startswith(b"WARC/")
                and length_match
                and len(block) == int(length_match[1])
            ):
                raise ValueError(
                    f"{path} has a damaged record after {records_read} whole ones"
                )
            records_read += 1
            yield (header + block,)
