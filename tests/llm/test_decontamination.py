import math
from collections import Counter
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    changed,
    make_corpus,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import (
    K1,
    B,
    LeakRule,
    _tokenize_items,
    _LeakFinder,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.llm.wand import InvertedIndex
from tillhouse.llm.words import split_terms
from tillhouse.operators.frames import create_literal_df


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.6])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    term_probs = 0.9 / np.arange(1, 121) ** 0.7
    weights = (rng.random((400, 120)) < term_probs) * rng.random((400, 120)) * 0.15
    query_mask = rng.random((300, 120)) < term_probs
    entries, terms = np.nonzero(weights)
    hits = InvertedIndex(terms, entries, weights[entries, terms]).search(
        *np.nonzero(query_mask), threshold
    )
    scores = query_mask @ weights.T
    assert hits and sorted(hit[:2] for hit in hits) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert all(
        math.isclose(score, scores[query, entry]) for query, entry, score in hits
    )


def test_score_is_bm25_normalized_by_item_self_score(spark):
    items = [words(18, 1) + ["the", "the"], words(9, 2) + ["the"], words(30, 3)]
    doc_freqs = Counter(word for item in items for word in set(item))
    mean_length = 20
    length_norm = K1 * (1 - B + B * len(items[0]) / mean_length)
    term_scores = {
        word: math.log(1 + (3 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
        * n
        * (K1 + 1)
        / (n + length_norm)
        for word, n in Counter(items[0]).items()
    }
    quoted_words = items[0][4:]
    [leak] = find_leaks(
        make_corpus(spark, [" ".join(quoted_words)]),
        benchmark(spark, enumerate(map(" ".join, items))),
    ).collect()
    assert leak.score == pytest.approx(
        sum(term_scores[word] for word in set(quoted_words)) / sum(term_scores.values())
    )


def test_finds_injected_items_regardless_of_offset_and_pass_count(spark):
    short_item = generate_text(24, "short")
    long_item = generate_text(300, "long")
    leaked_texts = [
        f"{generate_text(offset, offset)} {short_item} {generate_text(40, -offset)}"
        for offset in range(0, 70, 3)
    ]
    leaked_texts += [
        f"{generate_text(30_000, 1)}\n{long_item}",
        short_item.upper().replace(" ", ", "),
    ]
    leaked_texts += [changed(short_item, 11), long_item[: len(long_item) // 2]]
    clean_texts = [
        generate_text(500, 2),
        " ".join(sorted(short_item.split())),
        " ".join(short_item.split()[:6]),
    ]
    docs = make_corpus(spark, leaked_texts + clean_texts)
    items = benchmark(
        spark, [(1, short_item), (2, long_item), (3, generate_text(40, 3))]
    )
    leaks_df = find_leaks(docs, items)
    assert collect_sorted_rows(leaks_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(leaked_texts))
    ]
    assert collect_sorted_rows(
        find_leaks(docs, items, index_words=100)
    ) == collect_sorted_rows(leaks_df)
    assert collect_sorted_rows(
        drop_contaminated(docs, items, index_words=200), "text"
    ) == [(text,) for text in sorted(clean_texts)]


@pytest.mark.parametrize(
    "rule",
    [
        LeakRule(),
        LeakRule(shingle_words=4, min_overlap=0.3, min_words=6, shortest_item=2),
    ],
)
def test_search_matches_brute_force_verification(spark, rule):
    # Synthetic benchmark items and documents that quote fragments of them.
    rng, texts = Random(0), []
    tokenized_items = [
        words(size, size) for size in (3, 5, 8, 14, 24, 28, 40, 48, 60, 130)
    ] + [words(4, "refrain") * 10]
    for item in tokenized_items:
        answer_start = len(item) - len(item) // 4
        chunks = [item[start : start + 5] for start in range(0, len(item), 5)]
        quotes = [
            [item[answer_start:]],
            [item[: -(-answer_start // 2)]],
            [item[-10:]],
            [item[-9:]],
            chunks,
            chunks[-2:],
        ]
        quotes += [
            [item[rng.randrange(len(item)) :][: rng.randint(4, 16)] for _ in "ab"]
            for _ in range(10)
        ]
        texts += [
            " ".join(
                word for chunk in quote for word in words(70, rng.random()) + chunk
            )
            for quote in quotes
        ]
    texts.append(" ".join(texts))
    docs = make_corpus(spark, texts)
    items = benchmark(spark, enumerate(map(" ".join, tokenized_items)))

    finder_stub = SimpleNamespace(
        items=_tokenize_items(items)
        .where(f"size(words) >= {rule.shortest_item}")
        .toArrow(),
        rule=rule,
    )
    expected = sorted(
        (doc_id, item_id, *overlaps)
        for doc_id, term_hashes in enumerate(
            split_terms(pa.array([text])).hashes for text in texts
        )
        for item_index, item_id in enumerate(finder_stub.items["item_id"].to_pylist())
        if (overlaps := _LeakFinder._verify(finder_stub, term_hashes, item_index))
    )
    assert {(0, 1), (0.5, 0)} <= {leak[2:] for leak in expected}
    assert (
        collect_sorted_rows(
            find_leaks(docs, items, rule),
            "doc_id",
            "item_id",
            "question_overlap",
            "answer_overlap",
        )
        == expected
    )
    clean_ids = {row.doc_id for row in drop_contaminated(docs, items, rule).collect()}
    assert clean_ids and clean_ids == set(range(len(texts))) - {
        leak[0] for leak in expected
    }


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark, samples):
    plan = get_physical_plan(
        drop_contaminated(
            *(read_table(spark, samples, name) for name in ("documents", "benchmark"))
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_question_and_answer_are_verified_separately(spark):
    question = generate_text(20, "question")
    items = create_literal_df(
        spark,
        [(7, question, "forty two")],
        "item_id long, question string, answer string",
    )
    docs = make_corpus(
        spark,
        [
            f"{question}? Answer: forty-two.",
            f"{question}? Nobody knows.",
            "She is forty two.",
        ],
    )
    marked_rows = collect_sorted_rows(
        mark_contaminated(docs, items),
        "doc_id",
        "item_id",
        "question_overlap",
        "answer_overlap",
    )
    assert marked_rows == [(0, 7, 1, 1), (1, 7, 1, 0), (2, None, 0, 0)]


def test_sample_contamination_matches_substring_search(spark, samples):
    def normalize_text(row):
        return " ".join(row["text"].lower().split())

    items = [normalize_text(row) for row in read_sample_rows(samples, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(samples, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, samples), "doc_id", "contaminated"
        )
        == expected
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs, no_broadcast):
    item = generate_text(60, "twice")
    items = benchmark(
        spark,
        [
            (None, item),
            (None, item),
            (1, None),
            (2, ""),
            (3, "ba"),
            (4, generate_text(60, "one of two")),
        ],
    )
    clean_df = drop_contaminated(odd_docs, items)
    assert clean_df.columns == odd_docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text_key") == [
        (doc_id, "mine") for doc_id in (1, 2, 3, 4, 6, None)
    ]
    contaminated_df = mark_contaminated(odd_docs, items).where("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id", "n_items") == [
        (5, 1),
        (5, 1),
        (6, 1),
        (None, 1),
    ]
    assert drop_contaminated(no_docs, items).isEmpty()
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
