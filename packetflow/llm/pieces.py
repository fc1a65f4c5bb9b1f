"""SentencePiece encoding that keeps the place of every piece in the source text.

The model's normaliser is read from the model file: its compiled character map is a
double-array trie of source byte strings with their replacements, applied by longest
prefix. Normalising records, for every byte of the result, the source byte it came from,
and the pieces, laid end to end over the normalised text, are projected back through that
record to byte spans of the source. The ids are those of the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MODEL = "piece_bpe_32k.model"
_SPACE = "▁".encode()


class CharacterMap:
    """Replacements of source byte strings, from a compiled map.

    The map holds the size of a double-array trie, the trie's 32-bit units and the
    replacements, each ended by a zero byte. A unit's bits: 0-7 label, 31 leaf, 8 has a
    value, 9 offset extension, 10-30 offset.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """The longest mapped string at this place: its length and replacement."""
        units, found = self.units, None
        if not units:
            return None
        node = self._offset(units[0])
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(units) or units[node] & 0x800000FF != source[i]:
                break
            unit = units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceCodec:
    """A model with its normaliser; ``encode`` also gives the source span of each piece."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            blob = f.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=blob)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(blob)
        self.rules, self.suffix = model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        # A byte piece stands for one byte; the unknown piece's length depends on the text.
        self.widths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.UNKNOWN else len(p.piece.encode()) for p in model.pieces], np.int64)
        self.unknown = self.library.unk_id()

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, per byte and at its end, the source offset."""
        if not self.map.units and not self.rules.remove_extra_whitespaces:
            return self._plain(source)
        parts: list[tuple[bytes, int, int]] = []
        at = 0
        while at < len(source):
            hit = self.map.longest(source, at)
            if hit is None:
                lead = source[at]
                hit = (width := 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4), source[at:at + width]
            parts.append((hit[1], at, at + hit[0]))
            at += hit[0]
        text, origin = bytearray(), []
        trim = self.rules.remove_extra_whitespaces
        after_space = trim
        for new, start, _ in parts:
            for j in range(len(new)):
                if new[j] == 0x20 and after_space:
                    continue
                text.append(new[j])
                origin.append(start)
                after_space = trim and new[j] == 0x20
        while trim and text[-1:] == b" ":
            text.pop()
            origin.pop()
        end = max((b for _, a, b in parts if origin and a <= origin[-1]), default=0)
        return self._spaced(bytes(text), np.array([*origin, end], np.int64))

    def _plain(self, source: bytes) -> tuple[bytes, np.ndarray]:
        return self._spaced(source, np.arange(len(source) + 1))

    def _spaced(self, text: bytes, origin: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Add the leading or trailing space and write spaces as the piece symbol."""
        if text and self.rules.add_dummy_prefix:
            text = text + b" " if self.suffix else b" " + text
            origin = np.append(origin, origin[-1]) if self.suffix else np.insert(origin, 0, origin[0])
        if not self.rules.escape_whitespaces:
            return text, origin
        repeats = np.where(np.frombuffer(text, np.uint8) == 0x20, len(_SPACE), 1)
        return text.replace(b" ", _SPACE), np.append(np.repeat(origin[:-1], repeats), origin[-1])

    def spans(self, source: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every piece, in bytes of the source's UTF-8 form.

        A piece that only stands for the added space has an empty span. Pieces that each
        hold one byte of a longer source string share that string's begin.
        """
        text, origin = self.normalise(source.encode())
        widths = self.widths[ids]
        if self.unknown in ids:
            widths = self._unknown_widths(text, ids.tolist(), widths)
        ends = np.cumsum(widths)
        return origin[ends - widths], origin[ends]

    def _unknown_widths(self, text: bytes, ids: list[int], widths: np.ndarray) -> np.ndarray:
        """An unknown piece reaches to where the next known piece is found."""
        at, widths = 0, widths.copy()
        for i, piece in enumerate(ids):
            if piece == self.unknown:
                follow = next((p for p in ids[i + 1:] if p != self.unknown), None)
                place = text.find(self.library.id_to_piece(follow).encode(), at + 1) if follow is not None else len(text)
                widths[i] = place - at
            at += int(widths[i])
        return widths


@lru_cache(2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str, part_chars: int = 1_000_000) -> DataFrame:
    """(doc_id, ids, begins, ends, decoded) of every document; a null text is encoded as empty.

    ``begins`` and ``ends`` are byte offsets into the text. Texts are encoded in groups of
    up to ``part_chars`` characters, so memory follows the longest text, not the batch.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_path)
        for batch in batches:
            keys, texts = batch.column("doc_id"), [t or "" for t in batch.column("text").to_pylist()]
            first = 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size + len(texts[last]) <= part_chars):
                    size += len(texts[last])
                    last += 1
                part = texts[first:last]
                ids = own.library.encode(part, num_threads=1)
                decoded = own.library.decode(ids)
                ids = [np.array(i, np.int32) for i in ids]
                spans = [own.spans(t, i) if len(i) else (i, i) for t, i in zip(part, ids, strict=True)]
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32))
                begins, ends = (pa.array(np.concatenate([s[k] for s in spans]).astype(np.int32)) for k in (0, 1))
                flat = pa.array(np.concatenate(ids))
                yield pa.record_batch({
                    "doc_id": keys.slice(first, last - first),
                    "ids": pa.ListArray.from_arrays(offsets, flat),
                    "begins": pa.ListArray.from_arrays(offsets, begins),
                    "ends": pa.ListArray.from_arrays(offsets, ends),
                    "decoded": pa.array(decoded, pa.string()),
                })
                first = last

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>, decoded string")


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        for batch in batches:
            ids = batch.column("ids")
            bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            names += map(str, range(len(names), int(flat.max(initial=0)) + 1))
            hashes = [hashlib.sha256(",".join([names[i] for i in flat[a:b].tolist()]).encode()).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)]
            texts = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in batch.column("decoded")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(bounds), pa.int64()), "ids_sha256": hashes, "decoded_sha256": texts})

    return encoded.select("doc_id", "ids", "decoded").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all stored documents; ``tokenizers`` is the folder of model files."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    return piece_digests(encode_pieces(docs, path))
