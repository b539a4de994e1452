"""Vectorised word cutting against plain byte methods."""

from hypothesis import given
from hypothesis import strategies as st

from creditflow.llm.textbatch import MARKS, Words

TEXTS = st.lists(st.text(alphabet="ab.-*é \t\v\n\r\x1c\x85", max_size=30).map(str.encode), max_size=4)


@given(TEXTS)
def test_words_and_trimmed_words_equal_split_and_strip(texts):
    words = Words(texts)
    assert [words.data[a:b].tobytes() for a, b in zip(words.start, words.end)] == [w for t in texts for w in t.split()]
    words.trim()
    trimmed = [words.data[a:b].tobytes() for a, b in zip(words.start, words.end)]
    expected = [w.strip(MARKS) for t in texts for w in t.split()]
    assert [b"" if bare else w for w, bare in zip(trimmed, words.bare())] == expected
