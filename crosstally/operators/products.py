"""Map plant product codes to ERP product codes."""

from pyspark.sql import DataFrame

from crosstally.functions.text import normalize_text
from crosstally.operators.ledger import is_not_deleted


def with_erp_code(
    df: DataFrame, product_map_df: DataFrame, plant_code_col: str
) -> DataFrame:
    """Add ``erp_code`` by joining on ``plant_code_col``, which must already be normalized.

    Each input row yields one row per non-deleted mapping, or a null ``erp_code`` if it has none.
    """
    mapping_df = product_map_df.filter(is_not_deleted()).select(
        normalize_text("legacy").alias(plant_code_col),
        normalize_text("erp_code").alias("erp_code"),
    )
    return df.join(mapping_df, plant_code_col, "left")
