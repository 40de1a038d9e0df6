"""Exact Jaccard self-join of documents on word shingles, with connected components of the links.

1. Deduplicate identical shingle sets into points and prune those that cannot link (``shingles``).
2. Apply prefix filtering: two linked points share one of their rarest shingles. Points that are not
   connected this way never need a common pivot, so each connected group is an initial region.
3. Partition regions around pivots until each fits in a task, then join locally. The core of a large
   near-duplicate cluster is resolved from its distances to a single pivot (``voronoi``).

No link is approximated or missed. Shingles are compared by their 64-bit hashes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit, size

from crosstally.llm.rows import salted_left_join, exclude_documents
from crosstally.llm.shingles import ShingleIndex, SimilarityConfig
from crosstally.llm.voronoi import RegionLimits, join_regions
from crosstally.operators.graph import connected_components
from crosstally.operators.joins import join_lookup
from crosstally.sources.scratch import materialize


def jaccard_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    regions: RegionLimits = RegionLimits(),
    bucket_shingles: int = 1 << 21,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each distinct ``doc_id``.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts linked
    documents, including exact duplicates. Null texts and texts without words have no links. Neither
    does an id whose rows have conflicting shingle sets; it reports the largest set size. Rows with
    a null id are dropped. Texts are compared in full, other columns are ignored, and an empty input
    gives no rows.

    ``regions`` and ``bucket_shingles`` control task size and do not affect the result. Disabling
    ``count_links`` omits ``n_links``. The components are unchanged, but documents linked to the
    centre of a large cluster no longer need pairwise comparison.
    """
    index = ShingleIndex(documents, similarity, bucket_shingles)
    digests = materialize(index.digests())
    linkable = digests.filter("digest IS NOT NULL")
    unique_sets = linkable.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    unique_sets = materialize(unique_sets)
    points = materialize(
        index.points(unique_sets.select("id", "digest.size", "copies"))
    )

    region_points = _assign_prefix_regions(points, similarity)
    matches = materialize(join_regions(region_points, similarity, regions, count_links))
    roots = connected_components(matches.selectExpr("id AS a", "root AS b"))
    per_set = unique_sets.join(roots.withColumnRenamed("node", "id"), "id", "left")
    output_exprs = [
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(root, first_id, id) AS component_id",
    ]
    if count_links:
        per_set = per_set.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        output_exprs.append("ifnull(copies - 1, 0) + ifnull(links, 0) AS n_links")
    linked = salted_left_join(
        linkable, per_set.withColumnRenamed("id", "first_id"), "digest", ["id"]
    )
    unlinkable = digests.filter("digest IS NULL")
    return linked.unionByName(unlinkable, allowMissingColumns=True).selectExpr(
        *output_exprs
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each component, and rows with a null id."""
    components = jaccard_components(documents, similarity, count_links=False)
    return exclude_documents(documents, components.filter("doc_id <> component_id"))


def _assign_prefix_regions(
    points: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a ``region`` column that places each point in the same region as all of its matches.

    A match shares at least ``percent`` of the point's shingles. In both sets, the rarest shared
    shingle is therefore followed by at least ``min_overlap - 1`` others, which bounds the prefix.
    """
    min_overlap = expr(f"(size * {similarity.percent} + 99) div 100")
    slack = greatest(size("shingles") - min_overlap, lit(0)).cast("int")
    prefix = F.slice("shingles", 1, slack + 1)
    edges = points.select(
        explode(prefix).alias("a"), col("shingles")[0].alias("b")
    ).distinct()
    regions = connected_components(edges).selectExpr("node AS rarest", "root AS region")
    return join_lookup(
        points.withColumn("rarest", col("shingles")[0]), regions, ["rarest"], "inner"
    )
