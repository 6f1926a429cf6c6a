import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.words import SLICE_BYTES, iter_text_slices, split_terms, split_words

TEXTS = st.lists(st.none() | st.text("abAÉ1 \t\n\x00\xa0.—😀", max_size=30), max_size=6)


def to_word_lists(words):
    tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_words_and_terms_match_reference_tokenisation(texts):
    column = pa.array(texts, pa.string())
    filled_texts = [text or "" for text in texts]
    assert to_word_lists(split_words(column)) == [
        text.encode().split() for text in filled_texts
    ]
    assert to_word_lists(split_terms(column)) == [
        [w.encode() for w in regex.findall(r"\w+", t.lower())] for t in filled_texts
    ]


def test_word_hash_is_stable_across_batches():
    assert (
        split_words(pa.array(["word"])).hashes[0]
        == split_words(pa.array(["some more", "a word"])).hashes[-1]
    )


def test_slices_cover_all_rows_and_split_after_oversized_text():
    assert list(
        iter_text_slices(pa.array(["a", "b" * 2 * SLICE_BYTES, None, "c"]))
    ) == [slice(0, 2), slice(2, 4)]
