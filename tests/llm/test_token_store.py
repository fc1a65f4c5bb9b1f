import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from packetflow.llm.merge_automaton import TOKENIZER, AutomatonEncoder
from packetflow.llm.text_arrays import text_blocks
from packetflow.llm.token_store import BLOCK_TOKENS, TokenCoder, document_tokens, read_token_store, write_token_store
from packetflow.session import new_run_folder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER)
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def encoders():
    return AutomatonEncoder(PATH), Tokenizer.from_file(PATH)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "Word", "'s", "12", " ", "  ", "\n", "\t", "\r", "é", "!", "...", " ", "\x1c", "\x0b", "　", "<|endoftext|>", "日", "don't", "_"]), max_size=12).map("".join))
def test_words_add_up_to_the_text(encoders, text):
    encoder, tokenizer = encoders
    (_, _, data, offsets), = text_blocks(pa.array([text]))
    assert encoder.encode(data, offsets)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 63, 1000, 300_001])
def test_coder_round_trip_and_checkpoints(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 40_000)
    coder = TokenCoder(np.bincount(ids, minlength=3))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    for first, last in ((0, n // 3), (n // 2, n // 2 + 5), (n - 1, n)):
        if 0 <= first < last <= n:
            assert (coder.decode(block, first, last) == ids[first:last]).all()
    if n > 200_000:
        assert len(block["places"]) > 1 and len(block["code"]) < 1.3 * n
        with pytest.raises(ValueError, match="damaged"):
            coder.decode({**block, "code": b"\1" + block["code"][1:]})


def test_store_round_trip(spark, documents):
    texts = [(5, "five"), (1, None), (2, ""), (2, ""), (None, "first of all"), (9, "long words " * (BLOCK_TOKENS // 4)), (10, "after")]
    path = new_run_folder(spark, "store-test")
    write_token_store(documents(texts), path, PATH)
    rows = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 5, 9, 10]
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for row, text in zip(rows, ["first of all", "", "", "", "five", texts[5][1], "after"], strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2] and row.start == start
        start += len(ids)
    empty = new_run_folder(spark, "store-test")
    write_token_store(documents([]), empty, PATH)
    assert read_token_store(spark, empty).count() == 0


def test_stored_documents(spark, data_root):
    folder, start = os.path.join(data_root, "sf0.01"), 0
    got = {r.doc_id: r for r in document_tokens(spark, folder).collect()}
    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).orderBy("doc_id").select("doc_id", "text").collect()
    for doc, found in zip(docs, tokenizer.encode_batch([d.text or "" for d in docs], add_special_tokens=False), strict=True):
        ids = np.array([*found.ids, 2], "<u4")
        row = got[doc.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
