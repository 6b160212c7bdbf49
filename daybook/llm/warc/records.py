"""Column expressions for building and parsing WARC record headers."""

import string
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.columns import WHITESPACE, bind_once

BLANK_LINE = "\r\n\r\n"

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def base32_sha1(payload: Column) -> Column:
    """Return the conventional WARC payload digest: SHA-1 in upper-case base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        hex_chunks = [F.substring(hex_digest, start, 10) for start in (1, 11, 21, 31)]
        digits = F.concat(
            *[F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks]
        )
        return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)

    return bind_once(F.sha1(payload), hex_to_base32)


def page_record_id(page_id: Column, fingerprint: Column) -> Column:
    """Build a record id from which `parse_page_id` can extract the page id."""
    return F.concat_ws(
        "", F.lit("<urn:page:"), page_id, F.lit(":"), fingerprint, F.lit(">")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id, or return null if the format does not match."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def build_page_headers(
    *,
    record_id: Column,
    url: Column,
    captured_at: datetime,
    digest: Column,
    length: Column,
    refers_to: Column,
) -> Column:
    """Build a page's WARC and HTTP headers, as a revisit if `refers_to` is set, else a response.

    Whitespace in the URL is percent-encoded to prevent header injection. A null or empty URL
    becomes `about:blank`.
    """
    is_revisit = refers_to.isNotNull()
    escaped_url = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(f"%{ord(char):02X}")),
        WHITESPACE,
        F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank")),
    )
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": length},
    )
    warc_header = _build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": record_id,
            "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": escaped_url,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
            "WARC-Refers-To": refers_to,
            "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(length),
        },
    )
    return F.concat(warc_header, http_header).cast("binary")


def extract_warc_header(record: Column) -> Column:
    """Extract the WARC header from a `record` or `head` column as a string."""
    return F.substring_index(record.cast("string"), BLANK_LINE, 1)


def extract_header_field(header: Column, field_name: str) -> Column:
    """Return a header field's value by case-insensitive name, or null if it is missing."""
    value = F.regexp_extract(header, rf"(?i)\r\n{field_name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE))
