from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.support import make_corpus
from tests.support import get_physical_plan, collect_sorted_rows, session_config
from tillhouse.llm.mixing import MixtureConfig, mix_sources, source_weights
from tillhouse.llm.queries import source_mixture
from tillhouse.llm.tokens import token_count
from tillhouse.operators.frames import create_literal_df

TOKEN_COUNTS = np.array([9000, 900, 100])


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 900 + ["books"] * 90 + [None] * 10
    rows = [
        (doc_id, "word " * (5 + doc_id % 2 * 10), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_literal_df(spark, rows, "doc_id long, text string, source string")


def test_weights_are_temperature_scaled_to_target_entropy():
    weights = source_weights(
        TOKEN_COUNTS, MixtureConfig(target_entropy=1.2, max_epochs=100)
    )
    assert (weights.sum(), -weights @ np.log2(weights)) == pytest.approx((1, 1.2))
    exponents = np.diff(np.log(weights)) / np.diff(np.log(TOKEN_COUNTS))
    assert exponents[0] == pytest.approx(exponents[1])


def test_max_epochs_overrides_target_entropy_and_out_of_range_targets_are_clamped():
    shares = TOKEN_COUNTS / TOKEN_COUNTS.sum()
    assert max(
        source_weights(TOKEN_COUNTS, MixtureConfig(target_entropy=1.5, max_epochs=3))
        / shares
    ) == pytest.approx(3)
    assert source_weights(
        TOKEN_COUNTS, MixtureConfig(target_entropy=0)
    ) == pytest.approx(shares)
    assert source_weights(
        TOKEN_COUNTS, MixtureConfig(target_entropy=9, max_epochs=100)
    ) == pytest.approx([1 / 3] * 3)
    with pytest.raises(ValueError, match="passes"):
        source_weights(TOKEN_COUNTS, MixtureConfig(budget=30_000))


@pytest.mark.parametrize("budget", [3000, 20_000])
def test_each_source_meets_its_token_budget_and_is_sampled_evenly(docs, budget):
    config = MixtureConfig(max_epochs=6.5, budget=budget)
    mixed_rows = mix_sources(docs, config).collect()
    for source, n_tokens, weight in zip(
        ["web", "books", None], TOKEN_COUNTS, source_weights(TOKEN_COUNTS, config)
    ):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(sum(len(row.text.split()) for row in source_rows) - weight * budget)
            <= 8
        )
        assert all(
            abs(count - weight * budget / n_tokens) < 1
            for count in Counter(row.doc_id for row in source_rows).values()
        )
        assert 0.4 < np.mean([row.position for row in source_rows]) < 0.6


def test_sampling_depends_on_seed_but_not_on_partitioning(docs):
    def collect_mixture(df, seed):
        return collect_sorted_rows(
            mix_sources(df, MixtureConfig(seed=seed), F.length("text")),
            "doc_id",
            "epoch",
        )

    assert (
        collect_mixture(docs, 1)
        == collect_mixture(docs.repartition(7), 1)
        != collect_mixture(docs, 2)
    )


def test_high_cardinality_sources_match_reference_weights(spark):
    docs_df = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 3) AS text",
        "if(id < 120000, string(id), NULL) AS source",
    )
    token_counts = np.append(1 + np.arange(120_000) % 3, 120_000)
    expected = source_weights(token_counts, MixtureConfig())
    weights_df = (
        mix_sources(docs_df)
        .groupBy(F.col("source").cast("int"))
        .agg(F.max("source_weight").alias("weight"))
    )
    np.testing.assert_allclose(
        weights_df.toArrow().sort_by("source")["weight"].to_numpy(), expected
    )


def test_shuffle_join_and_broadcast_join_produce_same_mixture(spark, docs):
    broadcast_rows = collect_sorted_rows(mix_sources(docs))
    with session_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = mix_sources(docs)
        assert (
            "Broadcast" not in get_physical_plan(shuffled_df)
            and collect_sorted_rows(shuffled_df) == broadcast_rows
        )


def test_document_order_differs_between_epochs(docs):
    mixed_rows = (
        mix_sources(docs.where("source = 'books'"), MixtureConfig(budget=1800))
        .orderBy("position")
        .collect()
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in epoch_rows]
        for epoch_rows in (mixed_rows[:90], mixed_rows[90:])
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(900, 990))


def test_token_count_uses_custom_tokenizer_without_truncation(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.add_special_tokens(["bbb"])
    tokenizer.enable_truncation(5)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    counts_df = make_corpus(spark, ["ab" * 100 + "a", "bbb", None]).select(
        token_count(str(tmp_path / "tokenizer.json"))
    )
    assert collect_sorted_rows(counts_df.toDF("tokens")) == [(0,), (3,), (101,)]


def test_texts_are_not_shuffled(spark, samples):
    assert "partitioning" not in get_physical_plan(source_mixture(spark, samples))


def test_handles_edge_case_rows(odd_docs, no_docs):
    proportional_df = mix_sources(odd_docs, MixtureConfig(target_entropy=0))
    assert set(proportional_df.columns) == {*odd_docs.columns, "source_weight"}
    expected = [(*row, 0) for row in collect_sorted_rows(odd_docs, "doc_id", "weight")]
    assert collect_sorted_rows(proportional_df, "doc_id", "weight", "epoch") == expected
    assert mix_sources(odd_docs).where("source IS NULL").count() == 4
    assert (
        mix_sources(odd_docs.where("doc_id < 4")).isEmpty()
        and mix_sources(no_docs).isEmpty()
    )
