from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    changed,
    make_corpus,
    reference_connected_components,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.minhash import LshConfig
from tillhouse.llm.passages import PassageDedupConfig, remove_repeated_passages
from tillhouse.llm.queries import without_repeated_passages


def get_cleaned_texts(spark, texts, rule=PassageDedupConfig()):
    return [
        row.text
        for row in remove_repeated_passages(make_corpus(spark, texts), rule)
        .orderBy("doc_id")
        .collect()
    ]


def grams(text, length):
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(length))))


def test_lsh_uses_fewest_bands_that_meet_target_recall():
    bands, rows_per_band = LshConfig().shape()
    assert (
        1 - (1 - 0.8**rows_per_band) ** bands
        >= 0.995
        > 1 - (1 - 0.8**rows_per_band) ** (bands - 1)
    )
    with pytest.raises(ValueError, match="recall"):
        LshConfig(similarity=0.01).shape()


def test_duplicate_passage_is_kept_only_in_first_document(spark):
    paragraph = generate_text(60, "shared")
    greeting = generate_text(12, "greeting")
    multiline_passage = "\n".join(generate_text(10, line) for line in range(6))
    texts = [
        f"{greeting}\n{paragraph}\n{multiline_passage}\n{paragraph}",
        f"{greeting}\nété\n{paragraph}",
        f"one\n{changed(paragraph, 30)}",
        f"{multiline_passage}\ntwo",
        changed(paragraph, 15, 30, 45),
        f"{generate_text(200, 'before')} {paragraph} {generate_text(200, 'after')}",
    ]
    result = get_cleaned_texts(spark, texts)
    assert result[:5] == [texts[0], f"{greeting}\nété", "one", "two", texts[4]]
    assert result[5].startswith(generate_text(200, "before")) and result[5].endswith(
        generate_text(200, "after")
    )
    assert len(result[5].split()) <= 460 - 36


def test_inline_passage_is_fully_removed_when_it_spans_multiple_earlier_documents(
    spark,
):
    # The surrounding words and truncated copies are synthetic.
    def embed_passage(doc_id, passage):
        return " ".join(
            [
                *(f"a{doc_id}x{position}" for position in range(20)),
                *passage,
                f"z{doc_id}",
            ]
        )

    texts, expected = [], {}
    for seed, n_copies in enumerate([300, 1, 1, 1, 1, 1]):
        passage = generate_text(64, seed).split()
        expected[len(texts)] = embed_passage(len(texts), passage[7:57])
        texts += [embed_passage(len(texts), passage[7:57])]
        for input_words, remaining_words in [
            (passage[:57], passage[:7]),
            (passage[7:], passage[57:]),
            *[(passage, [])] * n_copies,
        ]:
            expected[len(texts)] = embed_passage(len(texts), remaining_words)
            texts.append(embed_passage(len(texts), input_words))
    assert get_cleaned_texts(spark, texts) == list(expected.values())


@pytest.mark.parametrize("block_size", [4, 200])
def test_removals_match_connected_components_of_all_similar_pairs(
    spark, no_broadcast, block_size
):
    # No two texts share an excerpt-length run of consecutive words, so only LSH banding can match them.
    rng = Random(0)
    texts = [generate_text(80, "a"), generate_text(80, "b")]
    for i in range(120):
        parent = rng.choice(texts[:2] if i % 2 else texts)
        texts.append(
            changed(parent, *rng.sample(range(80), rng.choice([1, 1, 2])), to=f"new{i}")
        )
    shingle_sets = [grams(text, 5) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= 0.8 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(range(len(texts)), similar_pairs)
    rule = PassageDedupConfig(80, 80, LshConfig(recall=0.9999, block_size=block_size))
    assert get_cleaned_texts(spark, texts, rule) == [
        text * (component_ids[doc_id] == doc_id) for doc_id, text in enumerate(texts)
    ]


def test_sample_output_has_no_duplicate_long_passages_and_reports_removed_spans(
    spark, samples
):
    originals = {
        row["doc_id"]: row["text"] for row in read_sample_rows(samples, "documents")
    }
    seen_passages, seen_shingles = set(), set()
    for row in without_repeated_passages(spark, samples).orderBy("doc_id").collect():
        original = originals.pop(row.doc_id)
        bounds = [
            0,
            *(bound for span in row.removed_spans for bound in span),
            len(original),
        ]
        segments = [original[start:end] for start, end in zip(bounds, bounds[1:])]
        assert row.text == "".join(segments[::2])
        assert row.removed_words == len(original.split()) - len(row.text.split())
        assert all(
            len(grams(removed, 5) & seen_shingles) > 0.6 * len(grams(removed, 5))
            for removed in segments[1::2]
        )
        assert seen_passages.isdisjoint(
            hash(ngram) for segment in segments[::2] for ngram in grams(segment, 50)
        )
        seen_passages.update(map(hash, grams(original, 50)))
        seen_shingles |= grams(original, 5)
    assert not originals


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = remove_repeated_passages(odd_docs)
    assert set(result.columns) == {*odd_docs.columns, "removed_spans"}
    expected = [
        (*row, 0) for row in collect_sorted_rows(odd_docs, "doc_id", "text", "keys")
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "text", "keys", "removed_words")
        == expected
    )
    assert remove_repeated_passages(no_docs).isEmpty()
