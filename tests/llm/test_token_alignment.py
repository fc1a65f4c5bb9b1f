import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from packetflow.llm.merge_automaton import TOKENIZER, byte_alphabet
from packetflow.llm.pieces import MODEL
from packetflow.llm.token_alignment import RUN_TOKENS, align, align_tokenizers, document_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def expected(docs):
    """Rows of (doc_id, text) pairs, by comparing the byte ranges of all tokens."""
    first, second = Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER)), SentencePieceProcessor(model_file=os.path.join(FOLDER, MODEL))
    first.encode_special_tokens = True
    alphabet, found, totals = byte_alphabet(), [], Counter()
    for key, text in docs:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append((key, [], [], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        covers = defaultdict(list)
        for j, end in enumerate(ends_b):
            for byte in range(end - len(bytes_b[j]), end):
                covers[byte].append(j)
        links = [(a[i], b[j]) for i, end in enumerate(ends_a) for j in sorted({j for byte in range(end - len(bytes_a[i]), end) for j in covers[byte]})]
        (after_a, after_b), i, j, groups = ({end: k for k, end in enumerate(ends, 1)} for ends in (ends_a, ends_b)), 0, 0, []
        for cut in sorted(after_a.keys() & after_b.keys()):
            k, m = after_a[cut], after_b[cut]
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        totals.update(set(links))
        found.append((key, a, b, groups, links, None))
    most = defaultdict(int)
    for (i, _), n in totals.items():
        most[i] = max(most[i], n)
    return Counter((key, len(a), len(b), len(groups), len(links), sum(totals[p] == most[p[0]] for p in links), sum(totals[p] for p in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for key, a, b, groups, links, _ in found), totals


def test_align_equals_overlap_of_ranges():
    draw = random.Random(3)
    for n in [*range(1, 60), 5000]:
        ends = [sorted({draw.randint(1, n) for _ in range(draw.randint(0, n))} | {n}) for _ in range(2)]
        links_a, links_b, cut_a, cut_b = align(*(np.array(e) for e in ends))
        starts = [[0, *e[:-1]] for e in ends]
        if n < 60:
            assert sorted(zip(links_a.tolist(), links_b.tolist(), strict=True)) == [
                (i, j) for i in range(len(ends[0])) for j in range(len(ends[1])) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        else:
            assert len(ends[0]) > RUN_TOKENS and len(links_a) == len(ends[0]) + len(ends[1]) - cut_a.sum()
        common = set(ends[0]) & set(ends[1])
        assert cut_a.tolist() == [e in common for e in ends[0]] and cut_b.tolist() == [e in common for e in ends[1]]


def test_odd_texts(spark, documents):
    texts = ["Hello world", " lead  and trail ", "naïve café 日本 🚀\n\ttab", "", None, "▁ x", "a\x00b", "<|endoftext|> </s> <0x41>", "unwanted tokenization " * 2000, "x", " "]
    docs = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    rows, pairs = align_tokenizers(documents(docs), os.path.join(FOLDER, TOKENIZER), os.path.join(FOLDER, MODEL))
    want, totals = expected(docs)
    assert Counter(tuple(r) for r in rows.collect()) == want
    assert {(r.a, r.b): r.n for r in pairs.collect()} == totals
    assert align_tokenizers(documents([]), os.path.join(FOLDER, TOKENIZER), os.path.join(FOLDER, MODEL))[0].count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in document_alignment(spark, folder).collect()) == expected(docs)[0]
