import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ratingsflow.llm.corpus import iter_chunks
from ratingsflow.llm.words import NON_SPACE_TABLE, Words

TEXTS_STRATEGY = st.lists(
    st.text("aAbé\x00 \n", max_size=60).map(str.encode), min_size=1, max_size=8
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.of(texts, NON_SPACE_TABLE)
    tokens = words.strings(np.arange(len(words))).to_pylist()
    tokens_by_text = [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_by_text == [re.findall(rb"\S+", text.lower()) for text in texts]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@given(TEXTS_STRATEGY)
def test_chunks_preserve_all_rows_and_have_bounded_size(texts):
    chunks = [chunk for _, chunk in iter_chunks([pa.record_batch({"text": texts})], 50)]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[1:])) <= 50 for chunk in chunks)
