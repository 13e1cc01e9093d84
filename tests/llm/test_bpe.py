from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sealwright.llm.bpe import decode_tokens, default_ranks, encode_and_decode, encode_texts, encode_tree, load_encoding, token_digests

ENCODING = load_encoding(default_ranks())


def whole(text: str) -> np.ndarray:
    return np.array(ENCODING.encode_ordinary(text), np.uint32)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab 's\n\t  \u00a0\u2028é漢1.,'Ll\x1c"), max_size=120), st.integers(1, 9))
def test_tree_gives_the_tokens_of_the_whole_text(text, leaf):
    assert encode_tree(text, whole, leaf).tolist() == whole(text).tolist()


def test_digests_match_the_library(documents, texts):
    for row in token_digests(documents, default_ranks()).collect():
        text = texts[row["doc_id"]] or ""
        ids = ENCODING.encode_ordinary(text)
        digest = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(ids), digest, hashlib.sha256(text.encode()).hexdigest())


def test_other_columns_stay(odd_rows):
    coded = decode_tokens(encode_texts(odd_rows, default_ranks()), default_ranks())
    assert coded.columns == [*odd_rows.columns, "tokens", "decoded"]
    assert sorted(bytes(r["decoded"]).decode() for r in coded.collect()) == sorted(r["text"] or "" for r in odd_rows.collect())
    assert encode_and_decode(odd_rows, default_ranks()).exceptAll(coded).isEmpty()
    assert encode_texts(odd_rows.limit(0), default_ranks()).count() == 0
