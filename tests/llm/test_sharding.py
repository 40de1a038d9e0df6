from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from crosstally.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, uses_python_udf
from tests.support import count_rows_by_value

SHARD_TREE = ShardTree.uniform(12, per_rack=2)


@pytest.fixture
def keys(spark):
    return spark.range(12_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    specs = [("a", "x", 1), ("a", "x", 2), ("a", "y", 0), ("b", "x", 3)]
    shards = [Shard(shard_id, *spec) for shard_id, spec in enumerate(specs)]
    counts = count_rows_by_value(keys.select(ShardTree(shards).shard_of("doc_id")))
    assert counts == pytest.approx({(0,): 2000, (1,): 4000, (3,): 6000}, rel=0.06)


def test_adding_region_reassigns_rows_only_to_new_region(keys):
    moves = count_rows_by_value(
        find_reassigned_rows(keys, SHARD_TREE, ShardTree.uniform(13, per_rack=2)),
        "to_shard",
    )
    assert moves == pytest.approx({(12,): 12_000 / 13}, rel=0.1)


def test_increasing_weight_reassigns_rows_only_to_enclosing_subtrees(keys):
    reweighted_tree = ShardTree(
        [replace(SHARD_TREE.shards[0], weight=3), *SHARD_TREE.shards[1:]]
    )
    moves = count_rows_by_value(
        find_reassigned_rows(keys, SHARD_TREE, reweighted_tree),
        "from_shard",
        "to_shard",
    )
    subtrees = [{0}, {0, 1}, {0, 1, 2, 3}]
    assert moves and all(
        any(new in subtree and old not in subtree for subtree in subtrees)
        for old, new in moves
    )


def test_slots_are_contiguous_and_deterministic_with_edge_case_rows(spark, configure):
    edge_case_rows = [(key, text) for key in (None, 7) for text in EDGE_CASE_TEXTS]
    df = documents(spark, [(n, "text") for n in range(300)] + edge_case_rows)
    sharded_df = assign_shards(df, SHARD_TREE)
    sizes = count_rows_by_value(sharded_df, "shard")
    assert set(count_rows_by_value(sharded_df, "shard", "slot")) == {
        (*s, n) for s in sizes for n in range(sizes[s])
    }
    assert count_rows_by_value(sharded_df, *df.columns) == count_rows_by_value(df)
    assert not uses_python_udf(sharded_df)

    baseline = count_rows_by_value(sharded_df, "doc_id", "shard", "slot")
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        count_rows_by_value(
            assign_shards(df.repartition(5), SHARD_TREE), "doc_id", "shard", "slot"
        )
        == baseline
    )
    assert assign_shards(documents(spark, []), SHARD_TREE).isEmpty()


def test_written_shards_are_sorted_by_slot(keys, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(assign_shards(keys, ShardTree.uniform(2)), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "x", -1)], [Shard(0, "a", "x")] * 2]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
