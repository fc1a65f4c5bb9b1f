import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from packetflow.llm.merge_automaton import TOKENIZER, AutomatonEncoder, MergeAutomaton, document_token_ids, encode_tokens
from packetflow.llm.text_arrays import text_blocks

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER)
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
PARTS = ["a", "Word", "'s", "12", " ", "  ", "\n", "\t", "\r", "é", "!", "...", " ", "\x1c", "\x0b", "　", "<|endoftext|>", "<|", "日", "don't", "_", "'", "ll", "'re",
         "'LL", "aaaa", "uuuuu", "ing", "s", "ation", "́", "٣"]


@pytest.fixture(scope="module")
def encoders():
    return AutomatonEncoder(PATH), AutomatonEncoder(PATH, specials=False), Tokenizer.from_file(PATH)


def ids_of(encoder, texts):
    out = []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        ids, counts = encoder.encode(data, offsets)
        assert len(counts) == len(offsets) - 1
        out += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text("abcdehilnorstu", max_size=30)), min_size=1, max_size=8))
def test_ids_equal_the_library(encoders, texts):
    own, plain, library = encoders
    for encoder, as_text in ((own, False), (plain, True)):
        library.encode_special_tokens = as_text
        assert ids_of(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_long_words(encoders):
    own, _, library = encoders
    library.encode_special_tokens = False
    texts = ["a" * 5001 + "b", "abcab" * 900 + " end", "inging" * 1000]
    assert ids_of(own, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_automaton_accepts_one_path_for_each_word():
    """Merges of a made-up alphabet, against trying every way to cut a word."""
    tokens = dict(enumerate([b"a", b"b", b"aa", b"ab", b"aab", b"ba"]))
    automaton = MergeAutomaton(tokens, [(0, 0, 2), (0, 1, 3), (0, 3, 4), (1, 0, 5)])

    def cuts(word):
        """All ways to cut a word; no merge leads to "aab", since "aa" forms first."""
        return [[]] if not word else [[i, *rest] for i, t in tokens.items() if i != 4 and word.startswith(t) for rest in cuts(word[len(t):])]

    for n in range(1, 10):
        for bits in range(2**n):
            word = bytes(b"ab"[bits >> i & 1] for i in range(n))
            accepted = [c for c in cuts(word) if all(automaton.accepts(np.array(c[:-1], np.int64), np.array(c[1:], np.int64)))]
            ids, counts = automaton.encode(np.frombuffer(word, np.uint8), np.array([0]))
            assert accepted == [ids.tolist()] and counts.tolist() == [len(ids)]


def test_odd_rows(spark, documents, encoders):
    texts = [(1, None), (2, ""), (3, "same text"), (3, "same text"), (None, "no id"), (4, "word " * 600_000)]
    rows = encode_tokens(documents(texts), PATH).collect()
    assert sorted((r.doc_id or 0, len(r.ids), r.decoded[:9]) for r in rows) == sorted(
        (i or 0, len(encoders[2].encode(t or "", add_special_tokens=False).ids), (t or "")[:9]) for i, t in texts)
    assert encode_tokens(documents([]), PATH).count() == 0


def test_stored_documents(spark, data_root, encoders):
    folder, library = os.path.join(data_root, "sf0.01"), encoders[2]
    library.encode_special_tokens = False
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    got = {r.doc_id: r for r in document_token_ids(spark, folder, os.path.dirname(PATH)).collect()}
    assert got.keys() == docs.keys()
    for (i, text), found in zip(docs.items(), library.encode_batch(list(docs.values()), add_special_tokens=False), strict=True):
        ids = np.array(found.ids, "<u4")
        decoded = library.decode(found.ids, skip_special_tokens=False)
        assert decoded == text
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
