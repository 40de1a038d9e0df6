"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstally.llm.shingles import SimilarityConfig

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İß \U0001f404\x00 e\u0301\u00a0\u2028",
    "long text " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key digest identity place block before set size count score window _salt a.b".split()


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns likely to cause name collisions."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id BIGINT, text STRING"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(rng: random.Random, length: int) -> list[str]:
    syllables = "ka lo mi ne ru sa ti vo ze pa".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)]


def brute_force_components(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> dict:
    """Compute the expected result of the Jaccard join by comparing all pairs of documents."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words, 0) + 1) if words else []
        shingles[doc_id] = {b" ".join(words[i : i + similarity.words]) for i in starts}

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    neighbours = {
        a: {b for b in shingles if a != b and is_similar(shingles[a], shingles[b])}
        for a in shingles
    }
    result = {}
    for start in shingles:
        visited, queue = {start}, [start]
        for node in queue:
            queue += neighbours[node] - visited
            visited |= neighbours[node]
        result[start, len(shingles[start]), min(visited), len(neighbours[start])] = 1
    return result


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
