"""Spelling variants: words of a corpus that differ by one character.

The words form a minimised acceptor. Composed with a transducer that makes exactly one edit
(a character inserted, deleted or replaced) and with the acceptor again, it accepts just the
pairs of near words. The composition is enumerated state by state, apart for each initial
state: words are grouped by their first half and by their second half, and an edit leaves
one of the two as it is. Groups are spread over the tasks, so no task holds the vocabulary.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetflow.session import new_run_folder

#: Runs of Latin letters; the range holds two signs that no word is likely to contain.
WORD = re.compile(r"[a-zÀ-ÿ]+")
_HELD_WORDS = 500_000


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n) of all words with at least ``shortest`` characters that occur ``least`` times.

    A word is a run of Latin letters with A-Z in lower case. Null texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            kept = [w for w in found if len(w) >= shortest]
            return pa.record_batch({"word": pa.array(kept, pa.string()), "n": pa.array([found[w] for w in kept], pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    # Unlike text, bytes are lower-cased for A-Z only.
                    found.update(WORD.findall(text.as_py().encode().lower().decode()))
                if len(found) > _HELD_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Acceptor:
    """A minimised acceptor for many word lists, one initial state each, that share all equal states.

    A state knows its arcs, whether a word ends in it and how many words it accepts. The
    words of a state are numbered in sorted order; an arc carries the number of words before.
    """

    ROOM = 400_000

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = final, *arcs
        state = self.known.get(key)
        if state is None:
            state = self.known[key] = len(self.arcs)
            before, places = int(final), {}
            for letter, target in arcs:
                places[letter] = target, before
                before += self.size[target]
            self.arcs.append(places)
            self.final.append(final)
            self.size.append(before)
        return state

    def add(self, words: list[str]) -> int:
        """The initial state of a sorted list of different words."""
        if len(self.arcs) > self.ROOM:
            self.__init__()
        nodes: list[tuple[bool, list[tuple[str, int]]]] = [(False, [])]
        last = ""

        def close(depth: int) -> None:
            while len(nodes) > depth + 1:
                final, arcs = nodes.pop()
                nodes[-1][1].append((last[len(nodes) - 1], self._state(final, arcs)))

        for word in words:
            common = 0
            for a, b in zip(last, word, strict=False):
                if a != b:
                    break
                common += 1
            close(common)
            if len(word) == common:  # only the empty word
                nodes[-1] = True, nodes[-1][1]
            for _ in range(len(word) - common - 1):
                nodes.append((False, []))
            if len(word) > common:
                nodes.append((True, []))
            last = word
        close(0)
        return self._state(*nodes[0])

    def near(self, initial: int) -> tuple[list[int], list[int]]:
        """Numbers of all pairs of the state's words that are one edit apart, each pair once."""
        arcs, final, size = self.arcs, self.final, self.size
        left: list[int] = []
        right: list[int] = []
        equal = [(initial, 0)]
        while equal:
            state, at = equal.pop()
            out = arcs[state]
            # Pairs of states behind the edit, which must now read the same.
            edited = [(a, at + i, b, at + j) for (a, i), (b, j) in combinations(out.values(), 2)]
            for letter, (target, skip) in out.items():
                if size[target] > 1:
                    equal.append((target, at + skip))
                # One side has a letter more. What follows it differs from it, so that each
                # pair is found at a single place of a run of equal letters.
                if final[state] and final[target]:
                    left.append(at)
                    right.append(at + skip)
                for after, (a, i) in arcs[target].items():
                    if after != letter and after in out:
                        b, j = out[after]
                        edited.append((a, at + skip + i, b, at + j))
            while edited:
                a, i, b, j = edited.pop()
                if a == b:
                    if size[a] == 1:
                        left.append(i)
                        right.append(j)
                    else:
                        left.extend(range(i, i + size[a]))
                        right.extend(range(j, j + size[a]))
                    continue
                if final[a] and final[b]:
                    left.append(i)
                    right.append(j)
                more, less = arcs[a], arcs[b]
                for letter in more.keys() & less.keys():
                    (c, k), (d, m) = more[letter], less[letter]
                    edited.append((c, i + k, d, j + m))
        return left, right


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each group: its near words there, and the most frequent of them."""
    acceptor, held = Acceptor(), None

    def groups(rows: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        """Results of all groups but the last, which may go on in the next batch."""
        key = [rows.column(c).combine_chunks() for c in ("part", "length", "half")]
        new = np.zeros(len(rows), bool)
        for column in key:
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.flatnonzero(new)])
        several = np.flatnonzero(np.diff(bounds) > 1)
        out: tuple[list, ...] = ([], [], [], [])
        parts, lengths = (key[i].take(pa.array(bounds[several])).to_pylist() for i in (0, 1))
        words, rest, n = (rows.column(c).to_pylist() for c in ("word", "rest", "n"))
        for part, length, first, stop in zip(parts, lengths, bounds[several].tolist(), bounds[several + 1].tolist(), strict=True):
            found: dict[int, list[int]] = {}
            for i, j in zip(*acceptor.near(acceptor.add(rest[first:stop])), strict=True):
                i, j = first + i, first + j
                x, y = words[i], words[j]
                # Longer pairs have groups of their own, and equal first halves meet in theirs.
                if (len(x) == length or len(y) == length) and (part == 0 or x[:length // 2] != y[:length // 2]):
                    found.setdefault(i, []).append(j)
                    found.setdefault(j, []).append(i)
            for i, others in found.items():
                most = max([n[j] for j in others])
                best = min([words[j] for j in others if n[j] == most])
                for column, value in zip(out, (words[i], len(others), most, best), strict=True):
                    column.append(value)
        return pa.record_batch([pa.array(c, t) for c, t in zip(out, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                               ["word", "n_near", "near_n", "near"]), rows.slice(int(bounds[-1]))

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        found, held = groups(pa.concat_tables([held, rows]) if held is not None else rows)
        yield found
    if held is not None:
        end = pa.table({c: pa.array([-1 if c in ("part", "length", "n") else ""], held.schema.field(c).type) for c in held.column_names}, schema=held.schema)
        yield groups(pa.concat_tables([held, end]))[0]


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) of all words that others are one edit away from.

    ``near`` is the most frequent of the near words, the first in code-point order among
    equals. ``counts`` has different words, all of at least two characters, with their ``n``.
    """
    size = F.length("word")
    places = []
    for length in (size, size - 1):  # as the shorter word of a pair or its equal, and as the longer
        half = F.floor(length / 2).cast("int")
        end = size - (length - half)  # where the second half of the shorter word begins
        places += [F.struct(F.lit(0).alias("part"), length.alias("length"), F.substring("word", F.lit(1), half).alias("half"), F.substring("word", half + 1, size).alias("rest")),
                   F.struct(F.lit(1).alias("part"), length.alias("length"), F.substring("word", end + 1, size).alias("half"), F.substring("word", F.lit(1), end).alias("rest"))]
    placed = counts.select("word", "n", F.explode(F.array(*places)).alias("p")).select("word", "n", "p.*")
    found = placed.repartition("part", "length", "half").sortWithinPartitions("part", "length", "half", "rest").mapInArrow(
        _near_words, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", "b.near", (-F.col("b.n")).alias("near_n"))


def spelling_groups(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the documents with the form that it is likely a variant of.

    A word's ``form`` is its most frequent near word if that occurs at least ``ratio`` times
    as often, else null. ``root`` is the last word that forms lead to, the word itself if it
    has none. Returns word, form, root, n, n_near and form_n. Only ``text`` is read; null and
    empty texts have no words, and rows that repeat count each.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "spelling")
    word_counts(docs, shortest, least).write.parquet(os.path.join(folder, "counts"))
    counts = spark.read.parquet(os.path.join(folder, "counts"))
    usual = F.col("near_n") >= ratio * F.col("n")
    counts.join(near_words(counts), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")).write.parquet(os.path.join(folder, "forms"))
    forms = spark.read.parquet(os.path.join(folder, "forms"))

    # Each round doubles the steps that a root is away. Counts grow along the forms, so few are needed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for i in range(64):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = os.path.join(folder, f"roots-{i}")
        roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        stored = spark.read.parquet(path)
        roots = stored.select("word", "root")
        if stored.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
