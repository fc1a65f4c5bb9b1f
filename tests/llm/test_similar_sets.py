import os
import re
from itertools import combinations

import pytest

from packetflow.llm import similar_sets
from packetflow.llm.components import connected_components
from packetflow.llm.similar_sets import group_similar, similar_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(rows, size, percent):
    """All pairs of different sets, joined in plain Python."""
    sets = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append((i, frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()))
    root = {s: s for _, s in sets}
    holders = {}
    for s in root:
        for x in s:
            holders.setdefault(x, []).append(s)

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    for near in {pair for group in holders.values() if len(group) < 400 for pair in combinations(group, 2)}:
        both = len(near[0] & near[1])
        if 100 * both >= percent * (len(near[0]) + len(near[1]) - both):
            root[find(near[0])] = find(near[1])
    least = {}
    for i, s in sets:
        if i is not None:
            least[find(s)] = min(i, least.get(find(s), i))
    return sorted([(i, len(s), least.get(find(s)) if s else i) for i, s in sets], key=str)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_stored_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    assert sorted(map(tuple, similar_documents(spark, folder).collect()), key=str) == by_hand([tuple(r) for r in rows], 4, 85)


def test_small_large_and_odd_sets(spark, documents, prose):
    rows = []
    for n in (*range(1, 30), 60, 300):
        words = prose(n, n).split()
        for edit in range(4):
            text = [*words]
            text[-edit:] = ["x"] * edit if edit else text[:0] or text
            rows.append((1000 - len(rows), " ".join(text[:n])))
    hub = prose(120, 99).split()
    rows += [(2000 + i, " ".join([*hub[:i], "new", *hub[i + 1:]])) for i in range(0, 120, 2)] + [(3000, " ".join(hub).upper())]
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "One "), (5, "One "), (None, "two")]
    assert sorted(map(tuple, group_similar(documents(rows), 5, 80).collect()), key=str) == by_hand(rows, 5, 80)
    assert group_similar(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 102), (102, 101), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_settled_components_take_few_tasks(spark):
    """Edges that already lead to their roots are aggregated once, not joined again."""
    edges = spark.createDataFrame([(i, i % 5) for i in range(5, 200)], "a long, b long").coalesce(1)
    context = spark.sparkContext
    context.setJobGroup("settled components", "")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = dict(map(tuple, connected_components(edges).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        context.setLocalProperty("spark.jobGroup.id", None)
    assert found == {i: i % 5 for i in range(200)}
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("settled components") for s in status.getJobInfo(job).stageIds}
    assert sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s))) <= 50


def test_clusters_of_many_blocks(spark, documents, prose, monkeypatch):
    """Chains of edited copies: neighbours link, distant ones only through others."""
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 4)
    rows = []
    for chain in range(3):
        words = prose(150, chain).split()
        for i in range(40):
            rows.append((len(rows), " ".join(words)))
            words[(i * 37) % 150] = f"edit{chain}x{i}"
            if i % 8 == 7:
                words[::10] = [f"more{chain}x{i}x{j}" for j in range(15)]
    assert sorted(map(tuple, group_similar(documents(rows), 5, 80).collect()), key=str) == by_hand(rows, 5, 80)
    assert len({r[2] for r in by_hand(rows, 5, 80)}) > 3
