import random
import struct
from hashlib import sha256

import pytest

import corpus_pipeline
from crosstally.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_words
from tests.support import count_rows_by_value, records

# Synthetic toxic word for the test.
BLOCKED_WORD = "snarfwit"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(6)
    path = tmp_path_factory.mktemp("corpus")
    texts = [generate_words(rng, 60) for _ in range(100)]
    for words in texts[:25]:
        words[5::20] = [BLOCKED_WORD] * 3
    benchmark_item = generate_words(rng, 20)
    texts += [texts[30], [*texts[31], "more"], generate_words(rng, 50) + benchmark_item]
    rows = [
        *enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (None, "no id"),
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(
            spark, [(n, int(n < 25)) for n in range(100)], "doc_id BIGINT, toxic INT"
        ),
        "benchmark": make_df(
            spark, [(1, " ".join(benchmark_item))], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes and count_rows_by_value(
            filtered_df
        ) <= count_rows_by_value(docs_df)
        docs_df, dropped_ids[name] = filtered_df, {
            row[0]
            for row in count_rows_by_value(docs_df) - count_rows_by_value(filtered_df)
        }
    assert dropped_ids == {
        "toxicity": set(range(25)),
        "exact_dedup": {100, 104, None},
        "jaccard_join": {101},
        "decontamination": {102},
    }

    texts = dict(count_rows_by_value(docs_df, "doc_id", "text").keys())
    encoded_rows = records(corpus_pipeline.encode(spark, docs_df, folder))
    assert {row["doc_id"]: row["decoded_sha256"] for row in encoded_rows} == {
        doc_id: sha256((text or "").encode()).hexdigest()
        for doc_id, text in texts.items()
    }
    for row in encoded_rows:
        packed = struct.pack(f"<{row['n_tokens']}I", *row["token_ids"])
        assert row["ids_sha256"] == sha256(packed).hexdigest()


def test_empty_corpus_produces_empty_output(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
