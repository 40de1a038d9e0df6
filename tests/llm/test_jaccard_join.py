import random

import pytest

from crosstally.llm import voronoi
from crosstally.llm.jaccard_join import jaccard_components
from crosstally.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    make_df,
    generate_words,
)
from tests.support import count_rows_by_value


def generate_near_duplicates(seed: int, count: int) -> list[tuple]:
    """Generate texts with a shared passage by copying earlier texts with up to three random edits."""
    rng = random.Random(seed)
    passage = generate_words(rng, 25)
    texts = [passage + generate_words(rng, length) for length in (0, 2, 5, 30, 60, 60)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), count), map(" ".join, texts)))


def generate_variants(count: int, edits: list[int]) -> list[tuple]:
    """Generate a 100-word text and ``count`` variants, cycling through ``edits`` for the substitution count."""
    rng = random.Random(count)
    original = generate_words(rng, 100)
    rows = [(count, " ".join(original))]
    for doc_id in range(count):
        words = list(original)
        for pos in rng.sample(range(100), edits[doc_id % len(edits)]):
            words[pos] = f"new{rng.randrange(50)}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture
def level_sizes(monkeypatch) -> list[int]:
    """Record the number of points, including replicas, at each recursion level."""
    sizes, original_crowded = [], voronoi._crowded

    def crowded_spy(rows, regions):
        sizes.append(rows.count())
        return original_crowded(rows, regions)

    monkeypatch.setattr(voronoi, "_crowded", crowded_spy)
    return sizes


def test_edge_cases_match_brute_force(spark):
    texts = [
        "a b c d e f g h",
        "A b\tc d e f\vg",
        "a b c d e f",
        "É b",
        "é b",
        "é\xa0b",
        "é  B ",
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS * 2, 1000),
        *generate_near_duplicates(1, 150),
    ]
    assert count_rows_by_value(
        jaccard_components(documents(spark, rows + rows[:3]))
    ) == brute_force_components(rows)


def test_recursive_partitioning_does_not_drop_or_duplicate_links(spark, monkeypatch):
    levels, original_split = [], voronoi._split
    monkeypatch.setattr(
        voronoi, "_split", lambda *args: levels.append(args[1]) or original_split(*args)
    )
    rows = generate_near_duplicates(2, 200)
    similarity = SimilarityConfig(words=3, percent=80)
    tight_limits = voronoi.RegionLimits(points=16, most_pivots=3)
    result_df = jaccard_components(
        documents(spark, rows), similarity, tight_limits, bucket_shingles=1000
    )
    assert count_rows_by_value(result_df) == brute_force_components(rows, similarity)
    assert len(levels) > 1


def test_distant_cells_do_not_share_a_window(spark):
    points = [
        ([0], 3, n, 10, 1, [n % 2 * 100 + k for k in range(9)], 40) for n in range(40)
    ]
    schema = (
        "region ARRAY<BIGINT>, side INT, id BIGINT, size BIGINT, copies BIGINT,"
        " shingles ARRAY<BIGINT>, load BIGINT, parent_load BIGINT, long_side INT"
    )
    split_df = voronoi._split(
        make_df(spark, points, schema), 0, SimilarityConfig(), voronoi.RegionLimits(16)
    )
    clusters_per_region = count_rows_by_value(
        split_df.selectExpr("string(region)", "id % 2").distinct(), "region"
    )
    assert len(clusters_per_region) > 1 and set(clusters_per_region.values()) == {1}


def test_long_side_of_window_is_not_replicated(spark):
    points = [([0], 1 + (n < 3), n, 10, 1, list(range(9)), 200, 1) for n in range(200)]
    schema = (
        "region ARRAY<BIGINT>, side INT, id BIGINT, size BIGINT, copies BIGINT,"
        " shingles ARRAY<BIGINT>, load BIGINT, long_side INT, parent_load BIGINT"
    )
    split_df = voronoi._split(
        make_df(spark, points, schema), 0, SimilarityConfig(), voronoi.RegionLimits(16)
    )
    assert count_rows_by_value(split_df.filter("side = 1"), "id") == {
        (n,): 1 for n in range(3, 200)
    }


@pytest.mark.parametrize("count_links", [True, False])
def test_sparse_near_duplicate_cluster_matches_brute_force(spark, count_links):
    rows = generate_variants(120, [0, 1, 1, 1, 1, 1, 1, 2, 3, 4])
    tight_limits = voronoi.RegionLimits(points=64)
    result_df = jaccard_components(
        documents(spark, rows), regions=tight_limits, count_links=count_links
    )
    assert count_rows_by_value(result_df) == {
        row[: 3 + count_links]: 1 for row in brute_force_components(rows)
    }


@pytest.mark.parametrize(("count_links", "edits"), [(True, [1]), (False, [1, 2])])
def test_dense_cluster_is_resolved_without_pairwise_comparison(
    spark, level_sizes, count_links, edits
):
    result_df = jaccard_components(
        documents(spark, generate_variants(6000, edits)), count_links=count_links
    )
    expected = (0, 6000) if count_links else (0,)
    assert count_rows_by_value(result_df.drop("doc_id", "n_shingles")) == {
        expected: 6001
    }
    assert level_sizes[1:] == [0]


def test_handles_skew_from_exact_duplicates(spark):
    text = " ".join(generate_words(random.Random(5), 40))
    rows = [(n, text if n % 3 == 0 else f"only {n}") for n in range(9000)] + [
        (-1, f"{text} more")
    ]
    result_df = jaccard_components(documents(spark, rows), bucket_shingles=16_000)
    assert count_rows_by_value(
        result_df.filter("n_links > 0"), "component_id", "n_links"
    ) == {(-1, 3000): 3001}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(None, "a"), (1, "a"), (1, "b"), (2, "a")], [(1, 1, 1, 0), (2, 1, 2, 0)]),
    ],
    ids=["no rows", "unusable ids"],
)
def test_empty_input_or_invalid_ids_produce_no_links(spark, rows, expected):
    assert (
        sorted(
            count_rows_by_value(jaccard_components(documents(spark, rows))).elements()
        )
        == expected
    )
