import os

import pytest
from sentencepiece import SentencePieceProcessor

from packetflow.llm.pieces import MODEL, CharacterMap, codec, document_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, MODEL)


def test_ids_text_and_spans(documents, model):
    texts = ["Hello  world", " lead and trail ", "naïve café 日本 🚀\n\ttab", "", None, "▁ x", "a\x00b", "ab " * 50_000]
    library = SentencePieceProcessor(model_file=model)
    rows = {r.doc_id: r for r in encode_pieces(documents(list(enumerate(texts))), model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        source, ids = (text or "").encode(), library.encode(text or "")
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids)
        spans = list(zip(rows[i].begins, rows[i].ends, strict=True))
        assert b"".join(source[a:b] for a, b in spans) == source
        for piece, (a, b) in zip(ids, spans, strict=True):
            name = library.id_to_piece(piece)
            assert library.is_byte(piece) or source[a:b].decode().replace(" ", "▁") in (name, name[1:])


def test_normaliser_matches_the_library(model):
    own = codec(model)
    for text in ("two  words", "é x", " "):
        assert own.normalise(text.encode())[0].decode() == own.library.normalize(text)


def test_longest_mapped_prefix_wins():
    """A hand-made trie of "a" -> "X" and "ab" -> "YZ"."""
    units = [0] * 512
    root, second, values = 256, 128, 64
    units[0] = root << 10
    a = root ^ ord("a")
    units[a] = ord("a") | 1 << 8 | (a ^ second) << 10
    units[second] = 1 << 31 | 0
    b = second ^ ord("b")
    units[b] = ord("b") | 1 << 8 | (b ^ values) << 10
    units[values] = 1 << 31 | 2
    blob = b"".join(u.to_bytes(4, "little") for u in units)
    table = CharacterMap(len(blob).to_bytes(4, "little") + blob + b"X\0YZ\0")
    assert table.longest(b"ac", 0) == (1, b"X")
    assert table.longest(b"xab", 1) == (2, b"YZ")
    assert table.longest(b"b", 0) is None


def test_every_stored_document(spark, data_root, model):
    folder = os.path.join(data_root, "sf0.001")
    rows = document_pieces(spark, folder, os.path.dirname(model)).collect()
    library = SentencePieceProcessor(model_file=model)
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "")) for i, t in docs.items()}
