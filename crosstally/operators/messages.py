"""Parse the import time, reply and JSON payload of queue messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, decode, explode, expr, from_json

from crosstally.codes import PLANT
from crosstally.functions.dates import parse_timestamp
from crosstally.functions.text import text_equals, normalize_text
from crosstally.session import apply_job_defaults

REPLY_CHARSET = "ISO-8859-1"

# Payload fields are declared as VARIANT so that an unexpected type affects only that field.
DOCUMENT_FIELDS = "doc VARIANT"
PAYLOAD_FIELDS = "doc VARIANT, date VARIANT, lines VARIANT"
LINE_FIELDS = "item STRING, sub STRING, product VARIANT, qty STRING"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_payload"


def parse_import_time() -> Column:
    """Return the time the message was enqueued, or null if its date or time is unparseable."""
    return parse_timestamp("imported_on", "imported_at")


def decode_reply(col_name: str = "return_text") -> Column:
    """Decode the ERP's binary reply to a string."""
    return decode(col_name, REPLY_CHARSET)


def filter_plant_messages(queue: DataFrame) -> DataFrame:
    return queue.filter(text_equals("origin", PLANT))


def with_parsed_body(messages: DataFrame, fields: str) -> DataFrame:
    """Parse the payload's ``fields`` into ``body``, or null if it isn't one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    payload is wrapped in an array followed by a sentinel element, and is valid only if the sentinel
    parses intact. The sentinel contains the payload's MD5 hash, so the payload cannot spoof it.
    """
    apply_job_defaults(messages.sparkSession)
    json_array = expr(
        f"""concat('[', payload, ',{{"{_END_SENTINEL}":"', md5(payload), '"}}]')"""
    )
    parsed = from_json(
        json_array,
        f"ARRAY<STRUCT<{fields}, {_END_SENTINEL} STRING>>",
        _STRICT_JSON_OPTIONS,
    )
    is_complete = f"size(body) = 2 AND get(body, 1).{_END_SENTINEL} = md5(payload)"
    body = expr(f"CASE WHEN {is_complete} THEN get(body, 0) END")
    # The explode blocks predicate pushdown, which would otherwise re-parse the payload per filter.
    return messages.withColumn("body", explode(array(parsed))).withColumn("body", body)


def json_string(variant_col: str) -> Column:
    """Return the variant column's value if it is a JSON string, otherwise null."""
    return expr(
        f"if(schema_of_variant({variant_col}) = 'STRING', string({variant_col}), NULL)"
    )


def with_document_key(messages: DataFrame) -> DataFrame:
    """Keep messages whose payload references a document and add its normalized ``doc_key``."""
    parsed = with_parsed_body(messages, DOCUMENT_FIELDS).withColumn(
        "doc_key", json_string("body.doc")
    )
    return (
        parsed.filter("doc_key IS NOT NULL")
        .withColumn("doc_key", normalize_text("doc_key"))
        .drop("body")
    )
