"""Match manually entered ledger postings, which lack a document key, to apparently missing items.

Postings with the same code, product, branch, quantity and day are interchangeable and form a
posting group (the ``stack`` column). Items are matched to groups with an equi-join, using one row
for each day in the tolerance window.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from crosstally.codes import POSTING_CODES
from crosstally.functions.branches import erp_branch
from crosstally.functions.dates import parse_date
from crosstally.functions.logic import holds, map_codes
from crosstally.operators.blocks import block_rows, deal_in_turn
from crosstally.operators.graph import connected_components
from crosstally.operators.items import DIRECTED_ITEM_KEY, ITEM_KEY, NOT_INTEGRATED
from crosstally.operators.joins import semi_join, drop_null_keys, anti_join, join_lookup
from crosstally.operators.ledger import round_to_plant_scale
from crosstally.operators.ordering import with_row_number
from crosstally.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    release_materialized,
)

MAX_DAYS_APART = 5

_STACK = ("mv_code", "product", "branch", "qty", "day")
_MATCH_COLUMNS = (*DIRECTED_ITEM_KEY, "record_id", "days_apart")
_BUNDLE_ROWS = 1000


def get_unkeyed_postings(postings_df: DataFrame) -> DataFrame:
    """Return the distinct item postings that have no document key, with their group key columns."""
    manual_df = postings_df.filter("doc_key IS NULL OR doc_key = ''").withColumns(
        {"qty": round_to_plant_scale("qty"), "day": parse_date("issued_on")}
    )
    return drop_null_keys(manual_df, _STACK).select(*_STACK, "record_id").distinct()


def find_candidate_groups(
    reconciled_df: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Return the posting groups that could match each missing item, with the difference in days."""
    day_offset = explode(sequence(lit(-max_days), lit(max_days)))
    return (
        reconciled_df.filter(col("verdict") == NOT_INTEGRATED)
        .filter("item_no IS NOT NULL AND stock_date IS NOT NULL")
        .select(
            *DIRECTED_ITEM_KEY,
            map_codes("direction", POSTING_CODES).alias("mv_code"),
            col("erp_code").alias("product"),
            erp_branch("branch").alias("branch"),
            round_to_plant_scale("qty_pri").alias("qty"),
            col("stock_date").cast("date").alias("day"),
        )
        .distinct()
        .withColumn("days_apart", day_offset)
        .withColumns(
            {"day": date_add("day", "days_apart"), "days_apart": F.abs("days_apart")}
        )
    )


def find_candidate_postings(
    candidate_groups_df: DataFrame, unkeyed_df: DataFrame
) -> DataFrame:
    """Return every candidate pair of item and posting."""
    return (
        candidate_groups_df.join(unkeyed_df, list(_STACK))
        .groupBy(*DIRECTED_ITEM_KEY, "record_id")
        .agg(F.min("days_apart").alias("days_apart"))
    )


def possibly_covered(
    candidate_groups_df: DataFrame, unkeyed_df: DataFrame
) -> DataFrame:
    """Return the distinct items that have a candidate posting, without enumerating the pairs.

    Days are encoded as one bitmask per 64-day period, so the join doesn't need a row per item for
    each day in the tolerance window.
    """
    join_keys = [*(name for name in _STACK if name != "day"), "period"]
    day_mask = expr("bit_or(shiftleft(1L, unix_date(day) & 63))")

    def build_day_masks(df: DataFrame, mask_column: str, *extra_keys: str) -> DataFrame:
        with_period_df = df.withColumn("period", shiftright(unix_date("day"), 6))
        return with_period_df.groupBy(*extra_keys, *join_keys).agg(
            day_mask.alias(mask_column)
        )

    joined_df = join_lookup(
        build_day_masks(candidate_groups_df, "wanted", *ITEM_KEY),
        build_day_masks(unkeyed_df, "typed"),
        join_keys,
        "inner",
    )
    return joined_df.filter("(wanted & typed) <> 0").select(*ITEM_KEY).distinct()


def assign_postings(candidate_groups_df: DataFrame, unkeyed_df: DataFrame) -> DataFrame:
    """Greedily match items to postings one-to-one.

    The result is equivalent to scanning ``find_candidate_postings`` ordered by days apart, record
    id and item, and accepting each pair whose item and posting are both still unmatched. The pairs
    are never enumerated, since a group of n postings with n candidate items would produce n^2 rows.

    Items and posting groups form independent connected components, which are resolved in parallel,
    each within one task. For a component too large for one task, the matches that are already
    certain are accepted in bulk until the remainder fits.
    """
    spark = candidate_groups_df.sparkSession
    group_key = to_json(struct(*_STACK)).alias("stack")
    free = materialize(unkeyed_df.select(group_key, "record_id"))
    claims = materialize(
        semi_join(candidate_groups_df.withColumn("stack", group_key), free, ["stack"])
        .groupBy("stack", *DIRECTED_ITEM_KEY)
        .agg(F.min("days_apart").alias("days_apart"))
    )
    match_dfs = []
    while True:
        components_df = materialize_with_cleanup(
            spark, partial(_find_conflict_components, claims, free)
        )
        small_df, oversized_df = components_df.filter("fits"), components_df.filter(
            "NOT fits"
        )
        match_dfs.append(materialize(_resolve_conflicts(claims, free, small_df)))
        if oversized_df.isEmpty():
            release_materialized(claims, free, components_df)
            return reduce(DataFrame.union, match_dfs)
        previous_dfs = claims, free, components_df
        claims, free = (semi_join(df, oversized_df, ["stack"]) for df in (claims, free))
        match_dfs.append(
            materialize_with_cleanup(spark, partial(_certain_matches, claims, free))
        )
        free = materialize(anti_join(free, match_dfs[-1], ["record_id"]))
        unmatched_df = anti_join(claims, match_dfs[-1], DIRECTED_ITEM_KEY)
        claims = materialize(semi_join(unmatched_df, free, ["stack"]))
        release_materialized(*previous_dfs)


def _find_conflict_components(claims: DataFrame, free: DataFrame) -> DataFrame:
    """Return each candidate group's component (``contest``) and whether that ``fits`` in a block."""
    edges_df = claims.select(to_json(struct(*DIRECTED_ITEM_KEY)), "stack").toDF(
        "a", "b"
    )
    nodes_df = connected_components(edges_df).toDF("stack", "contest")
    group_sizes_df = (
        claims.select("stack").union(free.select("stack")).groupBy("stack").count()
    )
    groups_df = group_sizes_df.join(nodes_df, "stack")
    fits_in_block = F.sum("count") <= block_rows(claims.sparkSession)
    return join_lookup(
        groups_df,
        groups_df.groupBy("contest").agg(fits_in_block.alias("fits")),
        ["contest"],
    )


def _resolve_conflicts(
    claims: DataFrame, free: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Greedily match each component. Most are tiny, so they are sent to Python in hash buckets."""
    row_count = components_df.agg(F.sum("count")).first()[0] or 0
    bucket = pmod(xxhash64("contest"), lit(1 + row_count // _BUNDLE_ROWS))

    def group_by_bucket(df: DataFrame, *columns: Column | str) -> GroupedData:
        joined_df = join_lookup(df, components_df, ["stack"], "inner")
        return joined_df.select(bucket.alias("bundle"), "stack", *columns).groupBy(
            "bundle"
        )

    item = struct(*DIRECTED_ITEM_KEY).alias("item")
    item_type = claims.select(item).schema["item"].dataType.simpleString()
    cogrouped = group_by_bucket(claims, item, "days_apart").cogroup(
        group_by_bucket(free, "record_id")
    )
    matches_df = cogrouped.applyInArrow(
        deal_in_turn, f"item {item_type}, record_id LONG, days_apart INT"
    )
    return matches_df.select("item.*", "record_id", "days_apart")


def _certain_matches(claims: DataFrame, free: DataFrame) -> DataFrame:
    """Pair each group's postings and items by rank, up to the first item that may match elsewhere.

    A match is certain if it sorts before the best candidate the item has in any other group. This
    always holds for the first candidate overall, so every iteration makes progress.
    """
    combined_df = claims.unionByName(free, allowMissingColumns=True)
    combined_df = combined_df.withColumn("is_posting", isnotnull("record_id"))
    sort_columns = ["record_id", "days_apart", *DIRECTED_ITEM_KEY]
    ranked_df = materialize(
        with_row_number(
            combined_df, "place", sort_columns, within=["stack", "is_posting"]
        )
    )
    postings_df = ranked_df.filter("is_posting").select("stack", "place", "record_id")
    first_postings_df = postings_df.filter("place = 1").selectExpr(
        "stack", "record_id AS top_id"
    )

    best_sort_key = expr("struct(days_apart, top_id AS record_id)")
    preference_rank = row_number().over(
        Window.partitionBy(*DIRECTED_ITEM_KEY).orderBy(best_sort_key)
    )
    preferred_groups_df = (
        join_lookup(
            ranked_df.filter("NOT is_posting").drop("record_id"),
            first_postings_df,
            ["stack"],
            "inner",
        )
        .withColumn("preference", preference_rank)
        .filter("preference <= 2")
        .groupBy(*DIRECTED_ITEM_KEY)
        .agg(
            min_by(struct("stack", "place", "days_apart"), "preference").alias("first"),
            F.min(when(col("preference") == 2, best_sort_key)).alias("rival"),
        )
        .select(*DIRECTED_ITEM_KEY, "first.*", "rival")
    )
    is_best_candidate = expr("rival IS NULL OR struct(days_apart, record_id) < rival")
    pairs_df = postings_df.join(
        preferred_groups_df, ["stack", "place"], "left"
    ).withColumn("certain", holds(isnotnull("days_apart") & is_best_candidate))
    cutoffs_df = (
        pairs_df.filter("NOT certain")
        .groupBy("stack")
        .agg(F.min("place").alias("first_doubt"))
    )
    matches_df = join_lookup(pairs_df, cutoffs_df, ["stack"]).filter(
        "first_doubt IS NULL OR place < first_doubt"
    )
    return matches_df.select(*_MATCH_COLUMNS)
