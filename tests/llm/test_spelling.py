import random
import re
from collections import Counter

import pytest

from packetflow.llm.spelling import Acceptor, near_words, spelling_groups


def near(x, y):
    if abs(len(x) - len(y)) > 1 or x == y:
        return False
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y, strict=True)) == 1
    x, y = sorted((x, y), key=len)
    return any(y[:i] + y[i + 1:] == x for i in range(len(y)))


def expected(texts, shortest=5, least=3):
    counts = Counter(w for t in texts for w in re.findall(r"[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    beside = {w: [v for v in counts if near(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in beside.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(beside[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_composition_finds_each_near_pair_once(seed):
    draw, acceptor = random.Random(seed), Acceptor()
    for _ in range(300):
        words = sorted({"".join(draw.choice("abc") for _ in range(draw.randint(0, 6))) for _ in range(draw.randint(1, 40))})
        pairs = [tuple(sorted(p)) for p in zip(*acceptor.near(acceptor.add(words)), strict=True)]
        assert sorted(pairs) == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if near(words[i], words[j])]


def test_groups_equal_brute_force(spark, documents):
    draw = random.Random(5)
    stems = ["".join(draw.choice("abéz") for _ in range(draw.randint(4, 9))) for _ in range(150)]

    def variant():
        word = draw.choice(stems)
        at = draw.randrange(len(word))
        return draw.choice([word, word.upper(), word[:at] + word[at + 1:], word[:at] + "b" + word[at:]])

    texts = [" ".join(variant() for _ in range(300)) + "," for _ in range(20)] + [None, "", "12 !", "aaaaa" * 20_000 + " x", "aaaaa" * 20_000, "aaaaa" * 20_000, ("aaaaa" * 20_000 + "a ") * 3]
    rows = spelling_groups(documents(list(enumerate(texts)) + [(0, texts[0]), (None, texts[1])])).collect()
    assert len(rows) > 200 and {tuple(r) for r in rows} == expected([*texts, texts[0], texts[1]])
    assert len({r.word for r in rows}) == len(rows)


def test_forms_lead_to_a_root(spark, documents):
    words = {"spelling": 40, "speling": 20, "spelin": 10, "pelin": 5, "other": 9}
    rows = {r.word: r for r in spelling_groups(documents([(1, " ".join(w for w, n in words.items() for _ in range(n)))])).collect()}
    assert {w: r.root for w, r in rows.items()} == {w: "other" if w == "other" else "spelling" for w in words}
    assert (rows["pelin"].form, rows["pelin"].form_n, rows["other"].n_near, rows["other"].form_n) == ("spelin", 10, 0, None)
    assert spelling_groups(documents([])).count() == 0


def test_large_group_of_near_words(spark):
    """All words share their first half, so they meet in one group."""
    words = [f"same{a}{b}{c}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst" for c in "xyz"]
    rows = near_words(spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")).collect()
    assert {r.n_near for r in rows} == {19 + 19 + 2} and len(rows) == len(words)
