"""End-to-end pipeline tests, plus empty-input tests for every query."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from tallyport.llm import queries
from tallyport.llm.__main__ import main
from tallyport.llm.mail import MessageRouter
from tallyport.llm.workspace import keep
from tests.llm.plain import make_corpus, prose
from tests.support.frames import to_multiset, frame

pytestmark = pytest.mark.side_by_side

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_input_tables(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            frame(spark, schema, tables.get(name, [])).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    # The spam and the password are synthetic test data.
    def make_spam(seed: object) -> str:
        return prose(seed, 40).upper().replace(" ", "?? ")

    question, story, letter = (
        prose(seed, 60) for seed in ("question", "story", "letter")
    )
    data_dir = write_input_tables(
        spark,
        tmp_path,
        documents=[
            (n, prose(n, 40) if n % 3 else make_spam(n), None) for n in range(60)
        ],
        labels=[(n, int(n % 3 > 0), None) for n in range(60)],
        benchmark=[(1, question), (2, None)],
    )
    clean = [(1, story), (2, None), (3, ""), (None, prose("long", 30_000))]
    with_secret, redacted = (
        (7, f"{letter} password={value}") for value in ("Z" * 12, "[REDACTED]")
    )
    duplicates = [(1, story), (5, f"{story} more")]
    contaminated = (6, f"{prose('own', 99)} {question}")
    expected_by_stage = [
        [*clean, with_secret, contaminated, *duplicates],
        [*clean, with_secret, contaminated],
        [*clean, with_secret],
        [*clean, redacted],
    ]

    docs = make_corpus(spark, [*expected_by_stage[0], (4, make_spam("new"))])
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = keep(stage(spark, docs, data_dir))
        assert docs.dtypes == make_corpus(spark, []).dtypes, name
        assert to_multiset(docs) == to_multiset(make_corpus(spark, expected)), name
    packed = corpus_pipeline.pack(spark, docs, data_dir)
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(
        queries.build_training_pieces(docs)
    )


def test_deduplicates_sample_and_retains_high_quality_documents(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    retained_docs = docs.join(corpus_pipeline.run(spark, sample), "doc_id", "semi")
    assert max(to_multiset(retained_docs, "text").values()) == 1
    quality_counts = to_multiset(labels.join(retained_docs, "doc_id"), "quality")
    assert (
        quality_counts[0,] < 5
        and quality_counts[1,] > 0.8 * to_multiset(labels, "quality")[1,]
    )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_input_tables(spark, tmp_path)).collect() == []


def test_cli_saves_query_result(spark, tmp_path):
    data_dir = write_input_tables(
        spark, tmp_path, documents=[(1, "Released under CC0.", None)]
    )
    main(["document_licenses", "--data", data_dir, "--save", f"{data_dir}/saved"])
    assert to_multiset(spark.read.parquet(f"{data_dir}/saved"), "licenses") == {
        ("CC0-1.0",): 1
    }


def test_executors_do_not_need_library_installed():
    script = "import pickle, sys; sys.modules['tallyport'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(MessageRouter(9, 2)),
        check=True,
    )
