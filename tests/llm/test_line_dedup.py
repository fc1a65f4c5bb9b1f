import hashlib
import os
from collections import defaultdict

from packetflow.llm.line_dedup import LineRuns, drop_shared_lines, shared_line_removal
from packetflow.session import new_run_folder

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(rows):
    """The same rule over plain dictionaries."""
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    order = lambda i: -1 if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(order(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == order(i)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def test_stored_documents(spark, data_root):
    for name in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root, name)
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
        got = sorted(map(tuple, shared_line_removal(spark, folder).collect()), key=str)
        assert got == by_hand([tuple(r) for r in docs])
        assert sum(r[2] for r in got) > 0


def test_odd_lines(spark, documents):
    long, other = "The same notice stands on every page of it", "É" * 40
    rows = [(i, f"own {i}\n \t{long.upper() if i % 2 else long}\r\n") for i in range(9)]
    rows += [(20 + i, f"{other}\n\n{other}") for i in range(4)] + [(3, None), (4, ""), (None, long), (None, long), (8, long), (30, "x" * 300_000)]
    got = drop_shared_lines(documents(rows))
    assert got.columns[:7] == documents(rows).columns[:7]
    found = sorted(((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in got.collect()), key=str)
    assert found == by_hand(rows)
    assert drop_shared_lines(documents([])).count() == 0


def test_levels_are_merged_and_settled_keys_stay_out(spark):
    runs = LineRuns(spark, new_run_folder(spark, "runs-test"), min_documents=2)
    for batch in ([(b"a", 9), (b"a", 8), (b"b", 9)], [(b"a", 7), (b"b", 7), (b"c", 6)], [(b"a", 5), (b"b", 5), (b"c", 5)]):
        runs.add(spark.createDataFrame(batch, "key binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert {bytes(r.key): (r.documents, r.last_doc) for r in runs.keys().collect()} == {b"a": (2, 9), b"b": (2, 9), b"c": (2, 6)}
