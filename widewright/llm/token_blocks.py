"""Store token ids in patched frame-of-reference blocks and read them back.

Ids are cut into blocks of 1,024.  A block keeps its smallest id and, for each
id, the difference to it in as many bits as nine tenths of the differences
need; the few larger ones are stored whole in an exception list.  A payload
starts with the offset of every block, so a reader can go straight to one.

Documents are stored in ascending key order: they are dealt into key ranges,
and each range writes segments of whole documents as rows of a Parquet table
(``range, segment, start, keys, counts, payload``).  Spark's commit protocol
makes the write safe against lost executors on any file system.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from widewright.llm.batches import lists, slices, text_chunks
from widewright.session import fresh_location, table_path

BLOCK = 1024
_CHUNK_BYTES = 16 << 20  # text tokenized at once; the more, the fewer words are met again
_SEGMENT_IDS = 1 << 20
_JOINED_WORDS = 1000
# Characters that keep their length in bytes when a text is normalised and lower-cased.
_STEADY = "^[!-~À-ÿ]+$"
# A full stop or comma that ends a word is a token of its own.
_MARKED = r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([.,])(\s|$)"


def pack(ids: np.ndarray, share: float = 0.9) -> bytes:
    """Encode ids; ``share`` of each block's differences fit its bit width, the rest become exceptions."""
    n = len(ids)
    table = np.resize(ids, (-(-n // BLOCK), BLOCK)).astype(np.uint32) if n else np.zeros((0, BLOCK), np.uint32)
    if n % BLOCK:
        table[-1, n % BLOCK:] = ids[-1]
    least = table.min(1, initial=0xFFFFFFFF)
    gaps = table - least[:, None]
    typical = np.partition(gaps, int(share * (BLOCK - 1)), axis=1)[:, int(share * (BLOCK - 1))]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    planes: dict[int, np.ndarray] = {}
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        bits = (gaps[rows, None, :] >> np.arange(width, dtype=np.uint32)[None, :, None]).astype(np.uint8) & 1
        planes |= dict(zip(rows.tolist(), np.packbits(bits, axis=2), strict=True))
    blocks = []
    for i, width in enumerate(widths.tolist()):
        places = np.flatnonzero(gaps[i] >= 1 << width) if width < 32 else np.zeros(0, np.int64)
        head = np.array([least[i], width, len(places)], "<u4")
        blocks.append(b"".join((
            head.tobytes(), planes[i].tobytes(), places.astype("<u2").tobytes(), gaps[i, places].astype("<u4").tobytes()
        )))
    starts = np.cumsum([0, *map(len, blocks)]) + 4 * (len(blocks) + 2)
    return np.array([n, *starts], "<u4").tobytes() + b"".join(blocks)


def unpack(payload: bytes) -> np.ndarray:
    """The ids of a payload made by :func:`pack`."""
    n = int.from_bytes(payload[:4], "little")
    count = -(-n // BLOCK)
    starts = np.frombuffer(payload, "<u4", count + 1, 4).tolist()
    heads = np.array([np.frombuffer(payload, "<u4", 3, s) for s in starts[:-1]], np.int64).reshape(count, 3)
    out = np.zeros((count, BLOCK), np.uint32)
    for width in np.unique(heads[:, 1]).tolist():
        rows = np.flatnonzero(heads[:, 1] == width)
        size = width * BLOCK // 8
        packed = np.array([np.frombuffer(payload, np.uint8, size, starts[i] + 12) for i in rows])
        bits = np.unpackbits(packed.reshape(len(rows), width, BLOCK // 8), axis=2)
        values = np.zeros((len(rows), BLOCK), np.uint32)
        for b in range(width):
            values |= bits[:, b].astype(np.uint32) << np.uint32(b)
        out[rows] = values
    for i in np.flatnonzero(heads[:, 2]).tolist():
        at = starts[i] + 12 + heads[i, 1] * BLOCK // 8
        places = np.frombuffer(payload, "<u2", heads[i, 2], at)
        out[i, places] = np.frombuffer(payload, "<u4", heads[i, 2], at + 2 * heads[i, 2])
    return (out + heads[:, :1].astype(np.uint32)).ravel()[:n]


# The rules under which words can be tokenized one by one: white space becomes a space, letters are
# lower-cased, and runs of letters, single digits and runs of marks are tokenized on their own.
_WORD_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}


class TextTokenizer:
    """Any tokenizer, run over whole texts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each."""
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(ids) for ids in found], np.int64)


class WordTokenizer:
    """A tokenizer whose tokens never span white space, run once for each distinct word of a batch of texts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        # Tokens are spelled with one character per byte, and a suffix where a word ends.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(token.removesuffix(suffix)) for token in vocabulary]

    def joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words as one text, which spares the tokenizer its record of places, and part them by length."""
        text = " ".join(words.to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        token_ends, word_ends = np.cumsum(self.lengths[ids]), np.cumsum(pc.binary_length(words).to_numpy())
        last = np.searchsorted(token_ends, word_ends)
        parted = last[-1] < len(ids) and np.array_equal(token_ends[last], word_ends)
        return (ids, np.diff(last, prepend=-1)) if parted else self.apart(words)

    def apart(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words one by one."""
        encoding = self.tokenizer.encode(words.to_pylist(), is_pretokenized=True, add_special_tokens=False)
        return np.array(encoding.ids, np.uint32), np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # the tokenizer does so anyway, except within special tokens
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _MARKED, r"\1 \2\3"))
        offsets = split.offsets.to_numpy()
        coded = split.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
        steady = pc.match_substring_regex(coded.dictionary, _STEADY).to_numpy(zero_copy_only=False)
        order = np.argsort(~steady, kind="stable")
        words, n = coded.dictionary.take(pa.array(order)), int(steady.sum())
        parts = [(np.zeros(0, np.uint32), np.zeros(0, np.int64)), self.apart(words.slice(n))]
        parts[1:1] = [self.joined(words.slice(i, min(_JOINED_WORDS, n - i))) for i in range(0, n, _JOINED_WORDS)]
        ids, counts = map(np.concatenate, zip(*parts, strict=True))

        place = np.argsort(order)[coded.indices.to_numpy(zero_copy_only=False)]
        first, each = (np.cumsum(counts) - counts)[place], counts[place]
        ends = np.cumsum(each)
        flat = ids[np.repeat(first - ends + each, each) + np.arange(each.sum())]
        return flat, np.diff(np.append(0, ends)[offsets - offsets[0]])


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def load(path: str) -> WordTokenizer | TextTokenizer:
    """The tokenizer of a file: word by word where its rules allow that, else over whole texts."""
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    by_word = (
        all(rules.get(part) == wanted for part, wanted in _WORD_RULES.items())
        and rules["model"]["type"] == "BPE" and not rules["model"].get("dropout")
        and not rules.get("truncation") and not rules.get("padding")
        and all(re.fullmatch(r"<\|[a-z]+\|>", token["content"]) for token in rules["added_tokens"])
    )
    return WordTokenizer(path) if by_word else TextTokenizer(path)


def with_end(flat: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    """The ids with ``end_id`` after each document."""
    return np.insert(flat, np.cumsum(counts), end_id)


def write_token_blocks(docs: DataFrame, path: str, *, tokenizer: str | None = None, end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending ``key`` order.

    NULL and empty texts consist of the end id.  Rows that repeat a key are
    all kept, next to each other.
    """
    spark, file = docs.sparkSession, tokenizer or default_tokenizer()
    keyed = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    place = F.size(F.filter(F.lit(cuts), lambda c: c < F.col("key"))) if cuts else F.lit(0)
    dealt = keyed.withColumn("range", place).repartitionById(len(cuts) + 1, F.col("range")).sortWithinPartitions("range", "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = start = 0
        for part, texts in text_chunks(batches, 1, _CHUNK_BYTES):
            flat, counts = load(file).encode(texts)
            ids, counts = with_end(flat, counts, end_id), counts + 1
            ends, keys = np.cumsum(counts), part.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(counts, _SEGMENT_IDS):
                one, held = np.array([b - a]), ids[ends[a] - counts[a]:ends[b - 1]]
                yield pa.RecordBatch.from_arrays([
                    part.column(2).slice(0, 1), pa.array([segment]), pa.array([start]),
                    lists(keys[a:b], one, pa.int64()), lists(counts[a:b], one, pa.int64()), pa.array([pack(held)], pa.binary()),
                ], names=["range", "segment", "start", "keys", "counts", "payload"])
                segment, start = segment + 1, start + len(held)

    schema = "range int, segment long, start long, keys array<long>, counts array<long>, payload binary"
    dealt.mapInArrow(run, schema).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments, each with ``first``, the number of ids in all segments before it."""
    segments = spark.read.parquet(path)
    # One row per range, so the running total is over a short table.
    totals = segments.groupBy("range").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = totals.select("range", (F.sum("ids").over(Window.orderBy("range")) - F.col("ids")).alias("before"))
    return segments.join(F.broadcast(before), "range").withColumn("first", F.col("before") + F.col("start")).drop("before")


def token_block_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids as blocks, read them back, and give each document's place and checksum."""
    path = fresh_location(spark, "token_blocks")
    write_token_blocks(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer=tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, keys, counts, payload = (batch.column(i)[row] for i in range(4))
                ids, counts = unpack(payload.as_py()).astype("<u4"), counts.values.to_numpy()
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[b - n:b].tobytes()) for n, b in zip(counts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(first.as_py() + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    stored = read_token_blocks(spark, path).select("first", "keys", "counts", "payload")
    return stored.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
