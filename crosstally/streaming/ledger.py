"""Streaming views of the stock ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from crosstally.codes import FINISHED_GOODS_PREFIX, RAW_MATERIAL_PREFIX
from crosstally.functions.dates import SECONDS_PER_HOUR, parse_date, seconds_between
from crosstally.functions.logic import first_match
from crosstally.functions.text import normalize_text, normalize_columns, is_filled
from crosstally.operators.joins import null_safe_join, join_lookup
from crosstally.operators.ledger import is_active_movement, get_pair_postings
from crosstally.operators.prechecks import MovementCheck, OrderCheck
from crosstally.sources.extract import Extract
from crosstally.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_materialized,
)
from crosstally.streaming.live import (
    deduplicate_stream,
    upsert_stream,
    create_result_table,
    run_stream,
)


def stream_blocking_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per blocking movement on arrival, flagging whether its order is closed."""
    extract = Extract(spark, data_dir)
    folder = resolve_output_folder(spark, output) / "blocking_alerts"
    blocking_movements = deduplicate_stream(
        extract.stream("stock_ledger")
        .filter(MovementCheck().condition())
        .select(
            "record_id", "branch", "issued_on", "doc_key", "order_id", "inserted_at"
        )
    )
    closed_orders = materialize(
        extract.table("production_orders")
        .filter(OrderCheck().condition() & is_filled("order_id"))
        .select(
            normalize_text("order_id").alias("order_key"),
            lit(True).alias("order_closed"),
        )
        .distinct()
    )

    def build_alerts(movements: DataFrame) -> DataFrame:
        alerts = join_lookup(
            movements.withColumn("order_key", normalize_text("order_id")),
            closed_orders,
            ["order_key"],
        )
        return alerts.drop("order_key").fillna({"order_closed": False})

    alerts_table = create_result_table(folder, build_alerts(blocking_movements).schema)

    def append_batch(batch_df: DataFrame, batch_number: int) -> None:
        alerts_table.write(batch_number, build_alerts(materialize(batch_df, spark)))

    run_stream(blocking_movements, folder, append_batch, every)
    release_materialized(closed_orders)
    return alerts_table.read()


def stream_ledger_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals by branch, product and movement code, deduplicating redeliveries."""
    code_columns = ("branch", "product", "mv_code")
    keys = (*code_columns, "issued_day")
    issued_day = parse_date("issued_on").alias("issued_day")
    ledger = (
        Extract(spark, data_dir).stream("stock_ledger").filter(is_active_movement())
    )
    movements = deduplicate_stream(
        ledger.select(
            "record_id",
            *normalize_columns(*code_columns),
            issued_day,
            "qty",
            "inserted_at"
        )
    ).selectExpr(*keys, "1L AS movements", "qty", "inserted_at AS last_inserted")

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("movements").alias("movements"),
            F.sum("qty").cast("decimal(28,6)").alias("qty"),
            F.max("last_inserted").alias("last_inserted"),
        )

    folder = resolve_output_folder(spark, output) / "ledger_totals"
    totals_table = create_result_table(folder, aggregate_totals(movements).schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        deltas = materialize(aggregate_totals(batch_df), spark)
        day = col("issued_day")
        candidate_totals = totals_table.read(
            day.isNull() | day.isin(deltas.agg(collect_set(day)).first()[0])
        )
        previous_totals = null_safe_join(
            candidate_totals, deltas.select(*keys), keys, "left_semi"
        )
        totals_table.write(
            batch_number, aggregate_totals(previous_totals.unionByName(deltas))
        )

    run_stream(movements, folder, upsert_batch, every)
    return totals_table.read()


def stream_order_pairing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Check that raw and finished movements for each lot and order arrive at most an hour apart."""
    keys = ("pair_key", "order_id")
    family = col("family")
    inserted_at = col("inserted_at")
    raw_at = col("raw_at")
    finished_at = col("finished_at")
    state = first_match(
        {
            "raw_only": finished_at.isNull(),
            "finished_only": raw_at.isNull(),
            "paired": F.abs(seconds_between(raw_at, finished_at)) <= SECONDS_PER_HOUR,
        },
        default="paired_late",
    )
    pairs = (
        get_pair_postings(Extract(spark, data_dir).stream("stock_ledger"))
        .filter(
            inserted_at.isNotNull()
            & family.isin(RAW_MATERIAL_PREFIX, FINISHED_GOODS_PREFIX)
        )
        .groupBy(*keys)
        .agg(
            F.min(when(family == RAW_MATERIAL_PREFIX, inserted_at)).alias("raw_at"),
            F.min(when(family == FINISHED_GOODS_PREFIX, inserted_at)).alias(
                "finished_at"
            ),
        )
        .withColumn("state", state)
    )
    return upsert_stream(
        pairs, resolve_output_folder(spark, output) / "order_pairing", keys, every
    )
