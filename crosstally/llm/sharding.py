"""Assign rows to shards by hierarchical weighted rendezvous hashing, using only DataFrame operations.

A key is routed from the root to a region, a rack and a shard. At each level, every child gets an
exponentially distributed score from the hash of the key and the child's name, with a rate equal to
its weight. The lowest score wins, so children are selected in proportion to their weights.

A child's score is independent of its siblings. When weights change, a key leaves a subtree only if
that subtree lost weight or the destination gained weight; no key moves between unchanged siblings.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    elt,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from crosstally.llm.rows import unique_column_name, get_shuffle_partitions

_LEVELS = ("region", "rack", "number")

# Slots are numbered per block. This caps the size of the block offset table, which is broadcast.
_MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class Shard:
    """A shard's location and weight. A shard with zero weight is drained and receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite, not negative and not all zero")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")

    @classmethod
    def uniform(
        cls, num_shards: int, per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of ``num_shards`` equally weighted shards, filling racks and regions in order.

        If all regions are full, an added shard starts a new region, so rows move only to that
        shard. Otherwise rows also move to the other shards of the region it joins.
        """
        per_region = per_rack * racks_per_region
        return cls(
            [
                Shard(n, f"region{n // per_region}", f"rack{n // per_rack}")
                for n in range(num_shards)
            ]
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
        key = col(key) if isinstance(key, str) else key
        active_shards = [shard for shard in self.shards if shard.weight]
        return _select_shard(xxhash64(key.cast("string")), active_shards, ())


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous 0-based index within its shard.

    Rows with the same ``key`` go to the same shard. Slots are ordered by the hash of ``row_id``,
    which gives each shard a deterministic pseudorandom order; rows with a duplicate or null id get
    consecutive slots. All rows and other columns are preserved, so empty input stays empty.

    No task has to hold a whole shard: each numbers a hash range (block) and adds the row count of
    the preceding blocks.
    """
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "before")
    sort_key = xxhash64(lit("slot"), col(row_id).cast("string"))
    num_blocks = min(16 * get_shuffle_partitions(df.sparkSession), _MAX_BLOCKS)
    block_bits = max(1, (num_blocks // len(tree.shards)).bit_length() - 1)
    sharded_df = df.withColumns(
        {"shard": tree.shard_of(key), block_col: shiftright(sort_key, 64 - block_bits)}
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    block_sizes = sharded_df.groupBy("shard", block_col).count()
    offsets = block_sizes.select(
        "shard", block_col, (running_count - col("count")).alias(offset_col)
    )
    block_row_number = row_number().over(
        Window.partitionBy("shard", block_col).orderBy(sort_key, row_id)
    )
    return (
        sharded_df.join(broadcast(offsets), ["shard", block_col])
        .withColumn("slot", col(offset_col) + block_row_number - 1)
        .drop(block_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def find_reassigned_rows(
    df: DataFrame, old_tree: ShardTree, new_tree: ShardTree, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose shard differs between the trees, with ``from_shard`` and ``to_shard``."""
    assignments = df.withColumns(
        {"from_shard": old_tree.shard_of(key), "to_shard": new_tree.shard_of(key)}
    )
    return assignments.filter("from_shard <> to_shard")


def _select_shard(key_hash: Column, shards: Sequence[Shard], path: tuple) -> Column:
    if len(shards) == 1:
        return lit(shards[0].number)
    children = defaultdict(list)
    for shard in shards:
        children[(*path, getattr(shard, _LEVELS[len(path)]))].append(shard)
    child_paths = sorted(children)
    scores = [
        struct(
            _rendezvous_score(key_hash, child, children[child]).alias("time"),
            lit(n).alias("n"),
        )
        for n, child in enumerate(child_paths, 1)
    ]
    selected_index = array_min(array(*scores))["n"]
    # elt evaluates only the selected branch, so each key evaluates one path, not the whole tree.
    branches = [
        _select_shard(key_hash, children[child], child).cast("string")
        for child in child_paths
    ]
    return elt(selected_index, *branches).cast("int")


def _rendezvous_score(key_hash: Column, path: tuple, shards: Sequence[Shard]) -> Column:
    hash_bits = shiftrightunsigned(
        xxhash64(key_hash, *(lit(str(part)) for part in path)), 12
    )
    return -log((hash_bits + 0.5) / 2.0**52) / math.fsum(
        shard.weight for shard in shards
    )
