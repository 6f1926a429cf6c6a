import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import changed, make_corpus, generate_text
from tests.support import collect_sorted_rows, get_sample_dir
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality import (
    dual_coordinate_descent,
    fit_quality,
    filter_by_quality,
    log_count_ratios,
)
from tillhouse.llm.toxicity import drop_toxic_documents, fit_toxicity, hash_subwords
from tillhouse.llm.training import (
    SampleLimits,
    sample_labelled_documents,
    score_documents,
)
from tillhouse.operators.frames import create_literal_df

# Synthetic placeholders for toxic terms.
INSULTS = ["snollygoster", "blatherskite", "mumpsimus"]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def insult_model(spark):
    texts = [
        (
            changed(generate_text(80, n), 9, 50, to=INSULTS[n % 3])
            if n % 5 == 0
            else generate_text(80, n)
        )
        for n in range(300)
    ]
    return fit_toxicity(
        make_corpus(spark, texts),
        make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(300)]),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, query, label):
    sample_dir = get_sample_dir("sf0.1")
    predictions_df = (
        query(spark, sample_dir)
        .where("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    recalls = (
        predictions_df.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.93


@pytest.mark.parametrize(
    ("fit", "split"),
    [(fit_quality, queries.QUALITY_SPLIT), (fit_toxicity, queries.TOXICITY_SPLIT)],
)
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, samples, fit, split
):
    docs = read_table(spark, samples, "documents")
    labels = read_table(spark, samples, "labels")
    label = F.col(split.label_column)
    flipped_labels = labels.withColumn(
        split.label_column, F.when(split.is_held_out(), 1 - label).otherwise(label)
    )
    models = [
        fit(docs, split.training_labels(labels)),
        fit(docs.repartition(5), split.training_labels(flipped_labels)),
    ]
    texts = docs.select("text").limit(50).toArrow()["text"].combine_chunks()
    assert np.array_equal(*(model.probabilities(texts) for model in models))


def test_subwords_include_each_word_and_its_character_ngrams():
    # " éab " has three 3-grams, two 4-grams and one 5-gram; " c " has a single 3-gram.
    assert [
        doc_indices.tolist()
        for doc_indices, _ in hash_subwords(pa.array(["Éab!", None, "c"]))
    ] == [
        [0, 2],
        [0, 0, 0, 2],
        [0, 0],
        [0],
        [],
    ]


def test_character_ngrams_detect_unseen_misspellings(spark, insult_model):
    misspelt_texts = [
        changed(generate_text(60, word), 3, 40, to=word)
        for word in ("snolygoster", "BLATHERSK1TE", "mumpsimuss")
    ]
    docs = make_corpus(spark, [*misspelt_texts, generate_text(60, "clean"), "", None])
    assert collect_sorted_rows(drop_toxic_documents(docs, insult_model), "doc_id") == [
        (3,),
        (4,),
        (5,),
    ]


def test_long_text_is_scored_without_truncation(insult_model):
    clean_text = generate_text(100_000, "long")
    assert insult_model.probabilities(
        pa.array([clean_text, clean_text + " mumpsimus" * 4000])
    ).round().tolist() == [0, 1]


def test_invalid_utf8_bytes_act_as_word_separators(spark, insult_model):
    # Deliberately invalid UTF-8.
    text = F.lit(b"mumpsimus\xffmumpsimus\xc3").cast("string")
    assert drop_toxic_documents(
        spark.range(1).withColumn("text", text), insult_model
    ).isEmpty()


def test_log_count_ratios_match_manual_calculation():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2])],
        np.array([True, True, False]),
    )
    positive_freqs = np.array([3, 2, 1]) / 6
    negative_freqs = np.array([1, 2, 2]) / 5
    assert ratios[:4] == pytest.approx(
        [*np.log(positive_freqs / negative_freqs), 0], abs=1e-6
    )


def test_dual_coordinate_descent_matches_grid_search_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2)).astype(np.float32)
    signs = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=60))

    def compute_loss(params):
        margins = signs * (params[:, :2] @ points.T + params[:, 2:])
        return (params**2).sum(axis=1) / 2 + np.maximum(0, 1 - margins).sum(axis=1)

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], signs, 2, cost=1
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-3, 3, 41)] * 3), axis=-1).reshape(-1, 3)
    assert (
        compute_loss(np.array([[*weights, bias]]))[0] <= 1.02 * compute_loss(grid).min()
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark, tmp_path):
    docs = make_corpus(spark, [f"text {doc_id:05}" for doc_id in range(50)])
    invalid_labels = [(None, 1), (0, None), (1, 7), (2, 0), (2, 1), (99, 1)]
    labels = make_labels_df(
        spark, invalid_labels + [(doc_id, 1) for doc_id in range(3, 50)] * 2
    )
    limits = [SampleLimits(), SampleLimits(documents=20), SampleLimits(text_bytes=105)]
    assert [
        sample_labelled_documents(docs, labels, limit, str(tmp_path)).count()
        for limit in limits
    ] == [47, 20, 10]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_handles_edge_case_rows(spark, odd_docs, no_docs, fit):
    labels = make_labels_df(
        spark, [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1), (None, 0)]
    )
    model = fit(odd_docs, labels)
    scored_rows = score_documents(odd_docs, model, 0.5).collect()
    assert len(scored_rows) == 10 and all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1
    assert (
        collect_sorted_rows(filter_by_quality(odd_docs, model, 0), "score")
        == [("mine",)] * 10
    )
    assert score_documents(no_docs, model, 0.5).isEmpty()
    assert fit(no_docs, labels).probabilities(pa.array(["any text"])) == pytest.approx(
        [0.5]
    )
    assert (
        fit(odd_docs, labels.where("label = 1")).probabilities(pa.array(["any text"]))
        > 0.5
    )
