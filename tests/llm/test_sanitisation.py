"""All addresses, numbers and names in this module are synthetic test data."""

import hashlib
import math
import re
from random import Random

import pytest

from tests.llm.support import make_corpus, read_sample_rows
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.queries import personal_data
from tillhouse.llm.sanitisation import DisclosurePolicy, find_disclosive_terms, sanitise


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit << index % 2, 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


CLINIC_TEXTS = [
    *[
        f"{word} Zanzibar hospice note: ann@example.org"
        for word in ("one", "two", "three")
    ],
    *[f"hospital note number{number}" for number in range(100)],
]


def test_identifier_spans_match_reference_regexes(spark):
    fragments = ["a", "_", "@", "x@y.z", ".", "-", " ", "+1", "("]
    fragments += ["1.2", "0.0255", "256", "4111", "1111 1111 1111", "😀", "\n"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "1.2.3.99999999999999999999",
    ]
    rows = (
        sanitise(make_corpus(spark, texts), DisclosurePolicy(min_support=10_000))
        .orderBy("doc_id")
        .collect()
    )
    assert [[(s.kind, s.start, s.end) for s in row.spans] for row in rows] == [
        find_reference_spans(text) for text in texts
    ]
    assert {span.kind for row in rows for span in row.spans} == set(REFERENCE_RULES)


def test_sample_report_matches_brute_force_without_python_workers(spark, samples):
    report_df = personal_data(spark, samples)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))
    rows_by_doc_id = {row.doc_id: row for row in report_df.collect()}
    for doc in read_sample_rows(samples, "documents"):
        row, spans = rows_by_doc_id.pop(doc["doc_id"]), find_reference_spans(
            doc["text"]
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
    assert not rows_by_doc_id


def test_disclosive_terms_are_generalised_to_a_safe_prefix_or_redacted(
    spark, no_broadcast
):
    texts = [
        row.text
        for row in sanitise(make_corpus(spark, CLINIC_TEXTS))
        .orderBy("doc_id")
        .collect()
    ]
    assert texts[0] == "one [REMOVED] hos* note: [EMAIL]"
    assert texts[3:] == CLINIC_TEXTS[3:]


def test_disclosure_is_pmi_over_information_content_and_applies_corpus_wide(spark):
    docs_df = make_corpus(spark, [*CLINIC_TEXTS, "Off to ZANZIBAR!"])
    policy = DisclosurePolicy(max_disclosure=0.9)
    disclosure = (
        find_disclosive_terms(docs_df, policy)
        .where("term = 'zanzibar'")
        .first()
        .disclosure
    )
    assert disclosure == pytest.approx(
        math.log((3 / 4) / (3 / 104)) / -math.log(3 / 104)
    )
    assert (
        sanitise(docs_df, policy).where("doc_id = 103").first().text
        == "Off to [REMOVED]!"
    )


def test_duplicates_do_not_add_support_and_protected_words_are_entities(spark):
    texts = (
        [CLINIC_TEXTS[0]] * 5
        + [f"{prefix} Quimby kayak" for prefix in "abc"]
        + CLINIC_TEXTS[3:]
    )
    terms_df = find_disclosive_terms(
        make_corpus(spark, texts), DisclosurePolicy(protected_words=("Quimby",))
    )
    assert collect_sorted_rows(terms_df, "term") == [("kayak",), ("quimby",)]


def test_rare_entities_are_pooled_by_kind(spark):
    texts = [
        f"note {number} Zanzibar {name}@example.org"
        for number, name in enumerate(["bo", "bo", "cy"])
    ]
    texts += [
        "kayak di@example.org ed@example.org flo@example.org",
        "kayak 192.0.2.1",
        "kayak +1 202 555 0100",
    ]
    docs_df = make_corpus(
        spark, [f"{text} desk@example.org" for text in texts + CLINIC_TEXTS[3:]]
    )
    sanitised = [
        row.text.removesuffix(" [EMAIL]")
        for row in sanitise(docs_df).orderBy("doc_id").collect()
    ]
    assert sanitised[:3] == [f"note {number} [REMOVED] [EMAIL]" for number in range(3)]
    assert sanitised[3:] == [
        "kayak [EMAIL] [EMAIL] [EMAIL]",
        "kayak [IP]",
        "kayak [PHONE]",
        *CLINIC_TEXTS[3:],
    ]


def test_tokens_shared_by_rare_identifiers_are_not_disclosive(spark):
    texts = [
        f"Zanzibar {name}@example.org" for name in ("bo", "cy", "di")
    ] + CLINIC_TEXTS[3:]
    assert collect_sorted_rows(
        find_disclosive_terms(make_corpus(spark, texts)), "term"
    ) == [("zanzibar",)]


def test_fully_redacts_overlapping_identifiers_and_handles_long_tokens(spark):
    texts = [
        "é +4111-1111-1111-1111@example.org é",
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    sanitised = [
        row.text
        for row in sanitise(make_corpus(spark, texts)).orderBy("doc_id").collect()
    ]
    assert sanitised == ["é [EMAIL] é", texts[1], texts[2], "[EMAIL]"]


def test_redacts_every_identifier_in_a_large_document(spark):
    text = "".join(f"user{number}@example.org é " for number in range(50_000))
    assert (
        sanitise(make_corpus(spark, [text])).select("text").first().text
        == "[EMAIL] é " * 50_000
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(
        sanitise(odd_docs), "doc_id", "text"
    ) == collect_sorted_rows(odd_docs.select("doc_id", "text").fillna(""))
    assert sanitise(no_docs).isEmpty()
