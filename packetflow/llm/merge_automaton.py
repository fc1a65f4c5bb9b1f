"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges lead to. It starts with
one state for each byte and an arc from every state to every byte. The merges are then
applied to it in their order, each by the same gadget: merging u and v adds a state for the
new token, which can be entered wherever u could and left for wherever v could, and takes
away the arc from u to v. A state is thus the last token read, and an arc's label is the
token it leads to. Since a gadget copies arcs, they are stored as references to the states
they were copied from, with the merge that made the copy.

Of all the ways to cut a word into tokens, the automaton accepts one. Encoding looks for it
along the arcs, the longest token first, for all the different words of a block at once.
Decoding emits the labels' bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from packetflow.llm.text_arrays import IntMap, ragged, run_hashes, text_blocks

TOKENIZER = "byte_bpe_50k.json"
_NEVER = np.int64(1 << 40)
#: Longer words are encoded one after the other instead of all in step.
LONG_WORD = 2000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """The automaton of a vocabulary (token bytes by id) and its merges (pairs of ids with the new id)."""

    def __init__(self, tokens: dict[int, bytes], merges: list[tuple[int, int, int]]):
        room = max(tokens) + 1
        self.width = np.zeros(room, np.int64)
        for token, label in tokens.items():
            self.width[token] = len(label)
        self.labels = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(room)), np.uint8)
        self.label_at = np.cumsum(self.width) - self.width

        # When each state was added, and the states its incoming and outgoing arcs were copied from.
        self.born, self.enter, self.leave = (np.zeros(room, np.int64) for _ in range(3))
        removed = np.zeros((len(merges), 2), np.int64)
        for step, (u, v, new) in enumerate(merges, 1):
            if self.born[new]:
                raise ValueError("two merges make the same token")
            self.born[new], self.enter[new], self.leave[new] = step, u, v
            removed[step - 1] = u << 32 | v, step
        self.removed = IntMap(removed[:, 0], removed[:, 1])

        # The tokens that merges can make, as a trie over their bytes. A merge of two tokens that
        # earlier merges never leave side by side makes none.
        made = {i for i, label in tokens.items() if len(label) == 1}
        u, v, new = np.array(merges, np.int64).reshape(-1, 3).T
        met = self.accepts(u, v, self.born[new])
        for (a, b, n), ok in zip(merges, met.tolist(), strict=True):
            if ok and a in made and b in made:
                made.add(n)
        arcs: dict[int, int] = {}
        ends: list[int] = [-1]
        for token in sorted(made):
            node = 0
            for byte in tokens[token]:
                key = node << 8 | byte
                node = arcs.setdefault(key, len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = token
        self.trie = IntMap(np.array(list(arcs), np.int64), np.array(list(arcs.values()), np.int64))
        self.ends = np.array(ends, np.int64)
        self.shorter = np.full(room, -1, np.int64)
        for token in made:
            node, found = 0, -1
            for byte in tokens[token][:-1]:
                node = arcs[node << 8 | byte]
                found = ends[node] if ends[node] >= 0 else found
            self.shorter[token] = found

    def accepts(self, states: np.ndarray, tokens: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether each state has an arc for the token beside it, or had it before a given merge."""
        out = np.ones(len(states), bool)
        at, s, t, until = np.arange(len(states)), states, tokens, np.full(len(states), _NEVER) if before is None else before
        while len(at):
            gone = self.removed.get(s << 32 | t, _NEVER) < until
            made_s, made_t = self.born[s], self.born[t]
            # The arc came with the younger of the two states, as a copy of an older arc.
            by_t, by_both = made_t > made_s, s == t
            # In a run of equal tokens pairs form from the left, so a single one never stands before a pair.
            gone |= by_t & (self.enter[t] == s) & (self.leave[t] == s)
            out[at[gone]] = False
            go = np.flatnonzero(~gone & (np.maximum(made_s, made_t) > 0))
            at, by_t, by_both, until = at[go], by_t[go], by_both[go], np.maximum(made_s, made_t)[go]
            s, t = s[go], t[go]
            s, t = np.where(by_t, s, self.leave[s]), np.where(by_t | by_both, self.enter[t], t)
        return out

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that begin at ``starts`` in ``data``, and how many each word has."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = np.diff(starts, append=len(data))
        longest = self._longest(data, np.repeat(starts + lengths, lengths))
        last, dead = np.full(len(data), -1, np.int64), np.zeros(len(data), bool)
        long = lengths > LONG_WORD
        for begin, stop in zip(starts[long].tolist(), (starts + lengths)[long].tolist(), strict=True):
            self._walk(longest[begin:stop].tolist(), last[begin:stop])

        # All words in step: take the arc of the longest token, else of a shorter one, else go back.
        at, begin, stop = starts[~long], starts[~long], (starts + lengths)[~long]
        token = longest[at]
        while len(at):
            end = at + self.width[token] - 1
            taken = ~dead[end]
            ask = np.flatnonzero(taken & (at > begin))
            taken[ask] = self.accepts(last[at[ask] - 1], token[ask])
            last[end[taken]] = token[taken]
            shorter = self.shorter[token]
            back = np.flatnonzero(~taken & (shorter < 0))
            at = np.where(taken, end + 1, at)
            go = np.flatnonzero(at < stop)
            token = np.where(taken, longest[np.minimum(at, len(data) - 1)], shorter)
            if len(back):
                dead[at[back] - 1] = True
                token[back] = last[at[back] - 1]
                at[back] -= self.width[token[back]]
            if len(go) < len(at):
                at, begin, stop, token = at[go], begin[go], stop[go], token[go]

        # Read every path from its last token back to its first.
        cut = np.zeros(len(data), bool)
        back, begin = starts + lengths - 1, starts
        while len(back):
            cut[back] = True
            back = back - self.width[last[back]]
            go = np.flatnonzero(back >= begin)
            back, begin = back[go], begin[go]
        return last[cut], np.add.reduceat(cut, starts, dtype=np.int64)

    def _longest(self, data: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The longest token that begins at each byte and ends before its word does."""
        out = np.zeros(len(data), np.int64)
        at, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            node = self.trie.get(node << 8 | data[at + depth])
            depth += 1
            go = np.flatnonzero(node >= 0)
            at, node = at[go], node[go]
            token = self.ends[node]
            hit = np.flatnonzero(token >= 0)
            out[at[hit]] = token[hit]
            go = np.flatnonzero(at + depth < limit[at])
            at, node = at[go], node[go]
        return out

    def _walk(self, longest: list[int], last: np.ndarray) -> None:
        """The same for a single long word, which would keep all others waiting."""
        known: dict[tuple[int, int], bool] = {}
        path, dead, at, token = [-1] * len(longest), bytearray(len(longest)), 0, longest[0]
        width, shorter = self.width.tolist(), self.shorter.tolist()
        while at < len(longest):
            end = at + width[token] - 1
            taken = not dead[end]
            if taken and at:
                arc = path[at - 1], token
                if arc not in known:
                    known[arc] = bool(self.accepts(*(np.array([t]) for t in arc))[0])
                taken = known[arc]
            if taken:
                path[end], at = token, end + 1
                token = longest[at] if at < len(longest) else -1
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead[at - 1] = 1
                token = path[at - 1]
                at -= width[token]
        last[:] = path

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each of several id sequences that lie one after the other."""
        widths = self.width[ids]
        text = self.labels[ragged(self.label_at[ids], widths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [text[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


class WordCutter:
    """Cuts texts into the words that merges never cross, as byte-level tokenizers do.

    A word is a run of letters, of digits or of other signs, with one space before it; the
    endings 's 't 're 've 'm 'll 'd after an apostrophe stand alone; of white space before a
    word the last character is cut off. What counts as a letter is asked of the tokenizer,
    once for each character.
    """

    LETTER, DIGIT, SIGN, WHITE = 1, 2, 3, 4
    ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

    def __init__(self, tokenizer: Tokenizer):
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.kinds = np.zeros(0x110000, np.uint8)

    def _kind(self, character: str) -> int:
        for kind, sample in ((self.LETTER, "a"), (self.DIGIT, "1"), (self.SIGN, "!")):
            if len(self.cut(sample + character)) == 1:
                return kind
        return self.WHITE

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the words of the texts begin, as a mask over their UTF-8 bytes."""
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        if len(heads) == len(data):
            points = data
        else:
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        kinds = self.kinds[points]
        if not kinds.all():
            for point in np.unique(points[kinds == 0]).tolist():
                self.kinds[point] = self._kind(chr(point))
            kinds = self.kinds[points]
        n = len(points)
        edge = np.zeros(n + 3, bool)
        edge[np.searchsorted(heads, offsets)] = True
        new = edge[:n].copy()
        new[1:] |= kinds[1:] != kinds[:-1]
        # The last white space before a word goes with the word if it is a space, else it stands alone.
        words = np.flatnonzero(new[1:] & ~edge[1:n] & (kinds[:-1] == self.WHITE)) + 1 if n else np.zeros(0, np.int64)
        new[words - 1] = True
        new[words[points[words - 1] == 0x20]] = False
        marks = np.flatnonzero(new & (points == ord("'")))
        if len(marks):
            padded = np.concatenate([points, np.zeros(3, points.dtype)])
            for ending in self.ENDINGS:
                hit = marks
                for i, letter in enumerate(ending, 1):
                    hit = hit[(padded[hit + i] == ord(letter)) & ~edge[hit + i]]
                new[hit + 1] = False
                after = hit + len(ending) + 1
                new[after[after < n]] = True
        mask = np.zeros(len(data), bool)
        mask[heads[new]] = True
        return mask


class AutomatonEncoder:
    """Encodes and decodes texts with the automaton of a byte-level tokenizer file.

    Words are remembered with their ids. With ``specials`` the strings of special tokens
    stand for those tokens, otherwise they are plain text.
    """

    ROOM = 600_000

    def __init__(self, path: str, specials: bool = True):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, cutter = file["model"], file["pre_tokenizer"]
        added = {t["content"].encode(): t for t in file["added_tokens"]}
        if (model["type"] != "BPE" or file["normalizer"] or cutter["type"] != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added.values())):
            raise ValueError("only plain byte-level tokenizers have a merge automaton")
        alphabet, vocab = byte_alphabet(), model["vocab"]
        tokens = {i: bytes([alphabet[c] for c in token]) for token, i in vocab.items()} | {t["id"]: text for text, t in added.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(tokens, [(vocab[u], vocab[v], vocab[u + v]) for u, v in pairs])
        self.cutter = WordCutter(Tokenizer.from_file(path))
        self.added = {text: t["id"] for text, t in added.items()} if specials else {}
        self.special = re.compile(b"|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True))) if self.added else None
        self._forget()

    def _forget(self) -> None:
        texts = list(self.added)
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        keys = run_hashes(np.frombuffer(b"".join(texts), np.uint8), starts)
        order = np.argsort(keys)
        self.keys, self.at, self.size = keys[order], order.astype(np.int64), np.ones(len(texts), np.int64)
        self.ids = np.array(list(self.added.values()), np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, and how many each text has."""
        found = []
        if self.special and self.special.search(blob := data.tobytes()):
            found = [m.span() for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False) for m in self.special.finditer(blob, a, b)]
        bounds = np.unique(np.concatenate([offsets, np.array(found, np.int64).reshape(-1)]))
        mask = self.cutter.starts(data, bounds)
        for a, b in found:
            mask[a + 1:b] = False
        starts = np.flatnonzero(mask)
        words, first, which = np.unique(run_hashes(data, starts), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, words)
        known = self.keys[np.minimum(place, len(self.keys) - 1)] == words if len(self.keys) else np.zeros(len(words), bool)
        if not known.all():
            new = np.flatnonzero(~known)
            begins = starts[first[new]]
            lengths = np.diff(starts, append=len(data))[first[new]]
            ids, sizes = self.automaton.encode(data[ragged(begins, lengths)], np.cumsum(lengths) - lengths)
            if len(self.keys) > self.ROOM:
                self._forget()
                return self.encode(data, offsets)
            self.at = np.insert(self.at, place[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, place[new], sizes)
            self.keys = np.insert(self.keys, place[new], words[new])
            self.ids = np.concatenate([self.ids, ids])
            place = np.searchsorted(self.keys, words)
        sizes = self.size[place][which]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        return self.ids[ragged(self.at[place][which], sizes)], np.diff(ends)


@lru_cache(2)
def automaton_encoder(path: str, specials: bool = True) -> AutomatonEncoder:
    return AutomatonEncoder(path, specials)


def encode_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document; a null text is encoded as empty.

    Rows that repeat a doc_id keep a row each, and further columns play no part.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = automaton_encoder(tokenizer)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                ids, counts = own.encode(data, offsets)
                bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, last - first), "ids": pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))),
                    "decoded": pa.array(own.automaton.decode(ids, counts), pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids (32-bit little-endian) and of the decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4").tobytes()
            hashes = [hashlib.sha256(flat[4 * a:4 * b]).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)]
            texts = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in batch.column("decoded")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(bounds), pa.int64()), "ids_sha256": hashes, "decoded_sha256": texts})

    return encoded.select("doc_id", "ids", "decoded").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all stored documents; ``tokenizers`` is the folder of tokenizer files."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return token_digests(encode_tokens(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)))
