"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve every input
column, and an empty corpus produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally.llm.decontamination import find_leaks
from crosstally.llm.exact_dedup import DigestIndex
from crosstally.llm.jaccard_join import drop_near_duplicates
from crosstally.llm.jobs import (
    TOXIC_FROM,
    corpus_table,
    default_codec,
    tokenized,
    toxicity_model,
)
from crosstally.llm.rows import unique_column_name, exclude_documents
from crosstally.llm.toxicity import with_toxicity
from crosstally.sources.scratch import materialize_with_cleanup, create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus labels. Keep null and empty texts."""
    toxicity_col = unique_column_name(docs, "toxicity")
    scored_df = with_toxicity(docs, toxicity_model(spark, sf_dir), toxicity_col)
    return scored_df.filter(col(toxicity_col)["score"] < TOXIC_FROM).drop(toxicity_col)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return DigestIndex(spark, create_scratch_folder(spark).path).keep_new(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows without words or an id are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows without words or an id are kept."""
    return exclude_documents(
        docs, find_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and digests to verify the round trip. Null text has no tokens."""
    return tokenized(docs, default_codec(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result as Parquet."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
