import pytest

import corpus_pipeline
from tests.llm.support import changed, read_sample_rows
from tests.support import collect_sorted_rows
from tillhouse.llm.corpus import read_table
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.scratch import materialize


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_each_stage_removes_its_injected_document(spark, samples, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(samples, "labels")
    }
    high_quality_texts = [
        row["text"]
        for row in read_sample_rows(samples, "documents")
        if labels.get(row["doc_id"]) == 1
    ]
    # Build synthetic documents from the words of high-quality ones; the first of `texts` is deliberately corrupted.
    reversed_words = " ".join(high_quality_texts).split()[::-1]
    long_text = " ".join(reversed_words[:20_000])
    benchmark_text = read_sample_rows(samples, "benchmark")[0]["text"]
    texts = [
        "### ".join(reversed_words[-200:]),
        long_text.replace(" ", "\n"),
        changed(long_text, 5),
        " ".join([*reversed_words[-400:], benchmark_text]),
    ]
    docs = read_table(spark, samples, "documents")
    injected_rows = [
        (9000 + i, text, "en", "src1", len(text))
        for i, text in enumerate([long_text, *texts])
    ]
    docs = docs.union(create_literal_df(spark, injected_rows, docs.schema.toDDL()))

    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        filtered_df = materialize(stage(spark, docs, samples), str(tmp_path))
        assert (
            filtered_df.dtypes == docs.dtypes
            and filtered_df.count() > 0.8 * docs.count()
        )
        assert {
            doc_id for doc_id in ids(docs) - ids(filtered_df) if doc_id >= 9000
        } == {9000 + stage_number}
        docs = filtered_df


def test_run_returns_mixture_of_deduplicated_documents(spark, samples):
    mixture = corpus_pipeline.run(spark, samples)
    assert (
        mixture.select("text").distinct().count()
        == len(ids(mixture))
        < mixture.count()
        < 1000
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_handles_edge_case_rows(spark, samples, odd_docs, no_docs, stage):
    result = stage(spark, odd_docs, samples)
    assert set(odd_docs.columns) <= set(result.columns) and len(
        set(result.columns)
    ) == len(result.columns)
    assert set(collect_sorted_rows(result, "doc_id", "text", "row")) <= set(
        collect_sorted_rows(odd_docs, "doc_id", "text", "row")
    )
    assert stage(spark, no_docs, samples).isEmpty()
