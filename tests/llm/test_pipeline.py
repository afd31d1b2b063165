"""Test the corpus pipeline on a synthetic corpus with one test case per stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from liftledger.scaling import written_copy
from tests.llm.corpora import (
    assert_extras_pass_through,
    documents,
    make_df,
    edge_case_rows,
    random_words,
)

FOOTER = "\nAll pages of this site end with this line."
BENCHMARK_ITEM = " ".join(random_words(900, 25))


def write_tables(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    labels = make_df(
        spark, [(n, int(n >= 100)) for n in range(110)], "doc_id long, toxic int"
    )
    benchmark = make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return docs


@pytest.fixture
def rows():
    body = " ".join(random_words(901, 200))
    return [
        *(
            (n, " ".join(random_words(n + 10, 40)) + FOOTER * (n < 3))
            for n in range(100)
        ),
        *((n, f"w{n} you stupid worthless idiot") for n in range(100, 110)),
        *[(200, body), (201, body.upper()), (202, body + " and more")],
        (300, f"As the test says: {BENCHMARK_ITEM}."),
        *edge_case_rows(),
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, rows):
    docs = input_df = write_tables(spark, tmp_path, rows)
    ids = Counter(doc_id for doc_id, _ in rows)
    removed = {}
    for name, stage in STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = written_copy(stage(spark, docs, str(tmp_path)))
        remaining_ids = Counter(row.doc_id for row in docs.select("doc_id").collect())
        ids, removed[name] = remaining_ids, sorted((ids - remaining_ids).elements())
    assert removed == {
        "toxicity": list(range(100, 110)),
        "line_dedup": [],
        "near_dedup": [-5, 201, 202],
        "decontamination": [300],
        "sentencepiece": [],
    }
    result = docs.collect()
    assert [row.doc_id for row in result if FOOTER in (row.text or "")] == [2]
    assert all(
        row.round_trip and (row.n_chars or 0) == len(row.text or "") for row in result
    )
    assert_extras_pass_through(docs)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [])
    result = run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    assert not result.collect()
