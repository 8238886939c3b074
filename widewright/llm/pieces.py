"""Encode texts with a SentencePiece model and place every piece in the source text.

The library gives the piece ids.  Where each piece lies in the source comes
from a replay of the model's normalisation: at every position the longest
entry of the compiled character map is applied, and each byte written keeps
the offset of the source bytes it stands for.  Pieces tile the normalised
text, so their lengths give their borders there and the kept offsets give the
borders in the source, in UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField
from sentencepiece import sentencepiece_model_pb2

from widewright.llm.batches import lists, map_texts
from widewright.session import table_path

_SPACE, _MARK = 0x20, "▁".encode()


class CharacterMap:
    """The compiled character map of a model: a double-array trie from UTF-8 keys to replacement texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int]:
        """Replacement and length of the longest key at ``at``; one character unchanged if there is none."""
        units, best = self.units, None
        if units:
            node = units[0] >> 10 << ((units[0] & 0x200) >> 6)
            for i in range(at, len(data)):
                node ^= data[i]
                unit = units[node]
                if unit & 0x800000FF != data[i]:
                    break
                node ^= unit >> 10 << ((unit & 0x200) >> 6)
                if unit >> 8 & 1:
                    best = units[node] & 0x7FFFFFFF, i + 1 - at
        if best:
            return self.texts[best[0]:self.texts.index(0, best[0])], best[1]
        width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
        return data[at:at + width], width


class Encoder:
    """A SentencePiece model with the source position of every piece."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        byte, unknown = 6, 2  # piece types of the model format
        self.lengths = np.array([
            1 if p.type == byte else -1 if p.type == unknown else len(p.piece.encode()) for p in proto.pieces
        ], np.int64)

    def origins(self, text: str) -> np.ndarray:
        """For each byte of the normalised text, and its end, the offset of its source in the text's bytes."""
        data, rules = text.encode(), self.rules
        out, at, after_space = [], 0, bool(rules.remove_extra_whitespaces)
        while after_space and at < len(data):
            new, width = self.map.longest(data, at)
            if new != b" ":
                break
            at += width
        if at < len(data):
            out += [at] * self._prefix()
        ends_in_space = 0
        while at < len(data):
            new, width = self.map.longest(data, at)
            if after_space:
                new = new.lstrip(b" ")
            for b in new:
                size = len(_MARK) if b == _SPACE and rules.escape_whitespaces else 1
                out += [at] * size
                ends_in_space = ends_in_space + size if b == _SPACE else 0
            if new:
                after_space = bool(rules.remove_extra_whitespaces) and new.endswith(b" ")
            at += width
        if rules.remove_extra_whitespaces and ends_in_space:
            at = out[-ends_in_space]
            del out[-ends_in_space:]
        return np.array([*out, at], np.int64)

    def _prefix(self) -> int:
        return (len(_MARK) if self.rules.escape_whitespaces else 1) if self.rules.add_dummy_prefix else 0

    def _all_origins(self, texts: list[str]) -> np.ndarray:
        """The origins of many texts, one after the other, as offsets in the texts joined by line feeds."""
        if self.map.units or self.rules.remove_extra_whitespaces:
            sizes = np.array([len(t.encode()) + 1 for t in texts])
            return np.concatenate([self.origins(t) + n for t, n in zip(texts, np.cumsum(sizes) - sizes, strict=True)])
        # Without a character map only spaces change, so all texts are aligned at once.
        data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
        widths = np.ones(len(data), np.int64)
        if self.rules.escape_whitespaces:
            widths[data == _SPACE] = len(_MARK)
        sizes = np.array([len(t.encode()) + 1 for t in texts])
        widths[(np.cumsum(sizes) - sizes)[sizes > 1]] += self._prefix()
        return np.repeat(np.arange(len(data)), widths)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, starts and ends of the pieces of all texts, and the number of pieces of each text."""
        rows = self.processor.encode(texts, num_threads=1, return_type="numpy")
        counts = np.array([len(r) for r in rows], np.int64)
        ids = np.concatenate(rows)
        sizes = self.lengths[ids]
        if (sizes < 0).any():
            named = [p for t in texts for p in self.processor.encode(t, return_type=str)]
            sizes = np.array([len(p.encode()) if n < 0 else n for p, n in zip(named, sizes.tolist(), strict=True)], np.int64)
        row = np.repeat(np.arange(len(texts)), counts)
        borders = np.cumsum(sizes) + row  # each text's origins hold one more entry, for its end
        origins = self._all_origins(texts)
        widths = np.array([len(t.encode()) + 1 for t in texts])
        shift = (np.cumsum(widths) - widths)[row]
        return ids, (origins[borders - sizes] - shift).astype(np.int32), (origins[borders] - shift).astype(np.int32), counts


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    with open(path, "rb") as f:
        return Encoder(f.read())


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text", keep=None) -> DataFrame:
    """Append ``piece_ids``, ``piece_starts`` and ``piece_ends`` (byte offsets in the text).

    NULL and empty text give empty arrays.  The model file is read by every
    Python worker from ``model``.  Columns already so named are replaced.
    """
    path = model or default_model()

    def run(texts: pa.Array) -> list[pa.Array]:
        *columns, counts = load(path).encode(texts.to_pylist())
        return [lists(values, counts, pa.int32()) for values in columns]

    names = ("piece_ids", "piece_starts", "piece_ends")
    return map_texts(docs, run, [StructField(n, ArrayType(IntegerType())) for n in names], text=text, keep=keep)


def piece_digests(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Per document: the number of pieces, digests of the ids and of the decoded text, and the bytes covered."""
    path = model or default_model()

    def run(texts: pa.Array) -> list[pa.Array]:
        encoder = load(path)
        flat, starts, ends, counts = encoder.encode(texts.to_pylist())
        cuts = np.cumsum(counts)[:-1]
        ids = [x.tolist() for x in np.split(flat, cuts)]
        decoded = encoder.processor.decode(ids, num_threads=1)
        return [
            pa.array(counts),
            pa.array([hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids]),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
            pa.array([int(x.sum()) for x in np.split(ends - starts, cuts)], pa.int64()),
        ]

    fields = [
        StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType()), StructField("covered_bytes", LongType()),
    ]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return map_texts(docs, run, fields, keep=["doc_id"])
