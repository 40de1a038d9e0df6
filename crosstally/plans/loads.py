"""Jobs that load raw extracts into typed tables and quarantine invalid records.

Valid and invalid records are written in a single pass to the ``part=loaded`` and
``part=quarantine`` partitions. Read either partition on its own, or the parent folder for both.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crosstally.operators import loads
from crosstally.plans.inputs import DOCUMENT_TABLES
from crosstally.sources.extract import Extract
from crosstally.sources.publish import Publication
from crosstally.sources.scratch import resolve_output_folder


def ledger_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ledger into a typed, deduplicated table and return each record's load outcome."""
    extract = Extract(spark, data_dir)
    fingerprints = extract.verify("stock_ledger")
    movements_df = loads.parse_movements(extract.table("stock_ledger"))
    output_columns = (
        "branch",
        "product",
        "doc_key",
        "item_no",
        "issued_day",
        "qty",
        "live",
    )
    return _publish_load(movements_df, output, "ledger_load", fingerprints).select(
        "record_id", "outcome", *output_columns
    )


def documents_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine inbound and outbound documents into one validated table of lines."""
    extract = Extract(spark, data_dir)
    fingerprints = extract.verify(*DOCUMENT_TABLES, "movement_types", "products")
    movement_types_df = extract.table("movement_types")
    products_df = extract.table("products")
    lines_df = loads.parse_document_lines(
        extract.headers(), extract.items(), movement_types_df, products_df
    )
    return _publish_load(lines_df, output, "documents_load", fingerprints)


def queue_payload_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON payloads of the plant's queue messages into typed document lines."""
    extract = Extract(spark, data_dir)
    fingerprints = extract.verify("integration_queue")
    lines_df = loads.parse_payload_lines(extract.table("integration_queue"))
    return _publish_load(lines_df, output, "payload_load", fingerprints)


def _publish_load(
    rows: DataFrame, output: str | None, name: str, fingerprints: dict[str, str]
) -> DataFrame:
    publication = Publication(
        resolve_output_folder(rows.sparkSession, output), name, fingerprints
    )
    if not publication.is_published():
        partition_col = when(col("outcome") == loads.LOADED, "loaded").otherwise(
            "quarantine"
        )
        with publication.draft() as draft:
            draft.write(
                "rows", rows.withColumn("part", partition_col), partition_by=["part"]
            )
    return publication.read("rows").drop("part", "raw")
