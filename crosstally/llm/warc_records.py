"""Build WARC 1.1 records from pages using column expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    translate,
    when,
)

from crosstally.llm.rows import null_to_empty, salted_left_join
from crosstally.sources.scratch import materialize

PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's conv and by RFC 4648, respectively.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(content: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest that web archives use to identify a payload."""
    digest = sha1(content)
    chunks = (
        lpad(conv(digest.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    )
    return translate(concat(*chunks), _SPARK_BASE32_ALPHABET, _BASE32_ALPHABET)


def build_warc_records(
    pages: DataFrame, captured_at: datetime, revisit_from: int = 0
) -> DataFrame:
    """Serialize each page as a WARC ``record`` string, without the two trailing CRLFs.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the smallest ``page_id`` gets the
    response record and the others get revisit records. Null HTML is treated as empty, a null URL
    becomes ``about:blank``, and whitespace in URLs is percent-encoded. Rows with a null id are
    always responses. Duplicate rows produce identical records.
    """
    payload = null_to_empty("html")
    records = pages.select(
        "page_id",
        _target_uri(col("url")).alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _record_id("page_id", "uri", "content"))
    revisits = _find_revisits(records.filter(octet_length("payload") >= revisit_from))

    is_revisit = col("original").isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block).cast("string"),
    }
    # A null value makes the whole header line null, so concat_ws skips it.
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    record = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)
    return records.join(revisits, "record_id", "left").select(record.alias("record"))


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each revisit's ``record_id`` to its ``original`` record, without shuffling payloads."""
    captures = materialize(records.filter("page_id IS NOT NULL").drop("payload"))
    original = F.min(struct("page_id", "record_id", "uri")).alias("original")
    duplicates = (
        captures.groupBy("content").agg(original, count("*").alias("n")).filter("n > 1")
    )
    joined = salted_left_join(captures, duplicates, "content", ["page_id"])
    revisits = joined.filter("record_id <> original.record_id").select(
        "record_id", "original"
    )
    return materialize(revisits.distinct())


def _target_uri(url: Column) -> Column:
    for char in "\t\n\v\f\r ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(url, lit("about:blank"))


def _record_id(*cols: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = md5(concat_ws(" ", *cols))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
