"""Jobs that generate repair commands for failing items and report on the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import repairs
from crosstally.operators.repairs import RepairRequest
from crosstally.plans.inputs import ITEM_TABLES, build_item_reconciliation
from crosstally.sources.extract import Extract
from crosstally.sources.publish import Publication
from crosstally.sources.scratch import resolve_output_folder

FIRST_QUARTER = RepairRequest("220", date(2023, 2, 10), date(2023, 3, 31))
CARCASS_REVERSAL = RepairRequest(
    "0103",
    date(2023, 1, 1),
    date(2023, 10, 27),
    integration_kind=repairs.REVERSE,
    direction=repairs.INCOMING,
    product="C1060",
    command=repairs.EXECUTE,
)


def item_repair_commands(
    spark: SparkSession,
    data_dir: str,
    request: RepairRequest = FIRST_QUARTER,
    output: str | None = None,
) -> DataFrame:
    """Reconcile a branch's items over a date range and issue one repair command per failing item.

    If ``request.errors_only`` is false, skip reconciliation and issue a single bulk command.
    """
    extract = Extract(spark, data_dir)
    run_signature = (request, extract.verify(*ITEM_TABLES))
    publication = Publication(
        resolve_output_folder(spark, output), "repair_commands", run_signature
    )
    if not publication.is_published():
        publication.ensure(commands=_build_commands(extract, request))
    return publication.read("commands")


def item_reverse_one_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Issue reversal commands for one branch's failing items of the main carcass product."""
    return item_repair_commands(spark, data_dir, CARCASS_REVERSAL, output)


def item_repair_report(
    spark: SparkSession,
    data_dir: str,
    request: RepairRequest = FIRST_QUARTER,
    output: str | None = None,
    repair: str | None = None,
) -> DataFrame:
    """Report the repair routine's replies for a request's failing items, in sequence order.

    If ``repair`` is set to the output folder of an executed repair, replies are read from there.
    """
    extract = Extract(spark, data_dir, {"repair_replies": repair or data_dir})
    run_signature = (request, extract.verify(*ITEM_TABLES, "repair_replies"))
    publication = Publication(
        resolve_output_folder(spark, output), "repair_report", run_signature
    )
    if not publication.is_published():
        with publication.draft() as draft:
            commands_df = draft.write("commands", _build_commands(extract, request))
            replies_df = repairs.filter_replies_by_commands(
                extract.table("repair_replies"), commands_df
            )
            draft.write("results", repairs.convert_replies_to_results(replies_df))
    return repairs.rank_by_sequence(publication.read("results"))


def repair_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all of the repair routine's replies in the result schema, in sequence order.

    Replies with an unparseable sequence number are also written to the ``unreadable`` table.
    """
    extract = Extract(spark, data_dir)
    replies_df = extract.table("repair_replies")
    run_signature = extract.verify("repair_replies")
    publication = Publication(
        resolve_output_folder(spark, output), "repair_results", run_signature
    )
    invalid_df = repairs.find_invalid_sequences(replies_df)
    publication.ensure(
        results=repairs.convert_replies_to_results(replies_df), unreadable=invalid_df
    )
    return repairs.rank_by_sequence(publication.read("results"))


def repair_follow_up(
    spark: SparkSession, data_dir: str, repair: str | None = None
) -> DataFrame:
    """Verify executed repairs by reporting each item's attempt count and current state.

    If ``repair`` is set to the output folder of an executed repair, its replies and ledger are used.
    """
    extract = Extract(spark, data_dir).after(repair)
    verdicts_df = build_item_reconciliation(extract).verdicts()
    return repairs.summarize_repair_outcomes(
        extract.table("repair_replies"), verdicts_df
    )


def _build_commands(extract: Extract, request: RepairRequest) -> DataFrame:
    if not request.errors_only:
        return repairs.build_bulk_command(extract.spark, request)
    return repairs.build_item_commands(
        request.narrow(build_item_reconciliation(extract)).failing(), request
    )
