"""Label the language of every word with a linear-chain conditional random field.

A word's score for each language comes from its letters (whole word, prefixes,
suffixes, three-letter sequences) and from lexicons of each language's common
words; learned transition weights tie neighbouring words together, so a text
that switches language is labelled piecewise.  Forward-backward gives each
word's probabilities; a text's language is the one with the largest share.

The field is fitted on a bounded sample of labelled texts (``per_language``
texts of each language); everything else runs over the whole table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from widewright.llm.batches import map_texts
from widewright.session import table_path

UNDETERMINED = "und"
_CHAIN = 64  # words of a text that are worked through side by side with those of other texts
_BUCKETS = 1 << 16


class Words(NamedTuple):
    """The words of some texts: distinct words, their positions, and the row of each position."""

    distinct: pa.Array
    index: np.ndarray
    row: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Lower-cased runs of letters."""
    split = pc.split_pattern_regex(pc.utf8_lower(texts), r"\PL+")
    flat = split.values.slice(split.offsets[0].as_py(), split.offsets[-1].as_py() - split.offsets[0].as_py())
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    coded = flat.filter(pa.array(real)).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), row[real])


class Features(NamedTuple):
    """Hashed letter features of words, as flat buckets with the word of each, and one key per word."""

    bucket: np.ndarray
    word: np.ndarray
    key: np.ndarray


def features_of(words: pa.Array) -> Features:
    """Whole word, prefixes and suffixes of one to three letters, and three-letter sequences, marks included."""
    marked = pc.binary_join_element_wise("\x02", words, "\x03", "")
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    starts, owner = ends - lengths, np.repeat(np.arange(len(lengths)), lengths)
    mix = np.uint64(0x9E3779B97F4A7C15)
    place = np.arange(len(letters)) - starts[owner]
    weight = (np.uint64(2) * place.astype(np.uint64) + np.uint64(1)) * mix
    scrambled = (letters + np.uint64(77)) * weight
    key = np.add.reduceat(scrambled ^ (scrambled >> np.uint64(29)), starts) * mix if len(letters) else np.zeros(0, np.uint64)

    def hashed(kind: int, *parts: np.ndarray) -> np.ndarray:
        h = np.full(len(parts[0]), kind, np.uint64)
        for p in parts:
            h = (h ^ p) * mix
        return (h >> np.uint64(48)).astype(np.int64) % _BUCKETS

    every = np.arange(len(lengths))
    buckets, owners = [hashed(1, key)], [every]
    inner = np.flatnonzero((place >= 1) & (place < lengths[owner] - 1))
    buckets.append(hashed(2, letters[inner - 1], letters[inner], letters[inner + 1]))
    owners.append(owner[inner])
    for n in (1, 2, 3):
        long = np.flatnonzero(lengths - 2 >= n)
        first, last = starts[long] + 1, ends[long] - 1 - n
        buckets += [hashed(2 + n, *(letters[first + i] for i in range(n))), hashed(5 + n, *(letters[last + i] for i in range(n)))]
        owners += [long, long]
    return Features(np.concatenate(buckets), np.concatenate(owners), key)


def chains(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chain and place of each word: every text is cut into chains of at most ``_CHAIN`` words."""
    if not len(row):
        return row, row
    first = np.flatnonzero(np.diff(row, prepend=-1))
    place = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    return np.cumsum(place % _CHAIN == 0) - 1, place % _CHAIN


def borders(local: np.ndarray, there: np.ndarray, step: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words of a text before and after each of its chains say about the chain's first and last word."""
    n, k = local.shape[1:]
    # The product of each chain's steps leads from its first word to its last one.
    through = np.eye(k, dtype=np.float32) * local[0][:, None, :]
    for t in range(1, len(local)):
        further = through @ step * local[t][:, None, :]
        through = np.where(there[t][:, :, None], further / further.sum((1, 2), keepdims=True), through)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(first, n))
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    before, after = np.ones((n, k), np.float32), np.ones((n, k), np.float32)
    later = [first[:np.searchsorted(-count, -i)] + i for i in range(1, count[0])]
    for c in later:
        reached = np.einsum("ni,nij->nj", before[c - 1], through[c - 1]) @ step
        before[c] = reached / reached.sum(1, keepdims=True)
    for c in reversed(later):
        reached = np.einsum("nij,nj->ni", through[c], after[c]) @ step.T
        after[c - 1] = reached / reached.sum(1, keepdims=True)
    return before, after


class Field(NamedTuple):
    """A fitted random field: languages, feature weights, transitions, and the lexicons with their weights."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_keys: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray

    def membership(self, keys: np.ndarray) -> np.ndarray:
        """For each word, the languages in whose lexicon it is."""
        if not len(self.lexicon_keys):
            return np.zeros((len(keys), len(self.languages)), np.float32)
        at = np.minimum(np.searchsorted(self.lexicon_keys, keys), len(self.lexicon_keys) - 1)
        return self.lexicon[at] * (self.lexicon_keys[at] == keys)[:, None]

    def scores(self, f: Features) -> np.ndarray:
        """The score of each distinct word for each language."""
        n = len(f.key)
        sums = [np.bincount(f.word, self.weights[f.bucket, k], n) for k in range(len(self.languages))]
        return np.stack(sums, 1) + self.membership(f.key) @ self.lexicon_weights

    def marginals(self, scores: np.ndarray, chain: np.ndarray, place: np.ndarray, text: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities by forward-backward, and the expected transitions within chains.

        ``text`` gives the text of each chain; consecutive chains of a text then count as one.
        """
        k, n = len(self.languages), int(chain[-1]) + 1
        local = np.ones((_CHAIN, n, k), np.float32)
        local[place, chain] = np.exp(scores - scores.max(1, keepdims=True))
        there = np.zeros((_CHAIN, n, 1), bool)
        there[place, chain] = True
        step = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0]
        if text is not None and (np.diff(text) == 0).any():
            before, backward[-1] = borders(local, there, step, text)
            forward[0] *= before
        forward[0] /= forward[0].sum(1, keepdims=True)
        for t in range(1, _CHAIN):
            a = forward[t - 1] @ step * local[t]
            forward[t] = a / a.sum(1, keepdims=True)
        for t in range(_CHAIN - 2, -1, -1):
            b = (backward[t + 1] * local[t + 1]) @ step.T
            backward[t] = np.where(there[t + 1], b / b.sum(1, keepdims=True), 1)
        both = forward * backward
        both /= both.sum(2, keepdims=True)
        ahead = local[1:] * backward[1:] * there[1:]
        norm = np.einsum("tni,ij,tnj->tn", forward[:-1], step, ahead, optimize=True)
        scaled = np.where(norm[..., None] > 0, ahead / np.maximum(norm[..., None], 1e-30), 0)
        pairs = step * np.einsum("tni,tnj->ij", forward[:-1], scaled, optimize=True)
        return both[place, chain], pairs


def fit(texts: pa.Array, labels: list[str], lexicon_words: int = 2000, rounds: int = 40, seed: int = 7) -> Field:
    """Fit the field on labelled texts by maximum likelihood.

    Each text's words carry its label.  Pieces of texts of different languages
    are joined into mixed chains so that the transitions learn how languages
    follow one another.
    """
    languages = sorted(set(labels))
    k, words = len(languages), words_of(texts)
    f = features_of(words.distinct)
    truth = np.array([languages.index(x) for x in labels], np.int64)[words.row]
    counts = np.zeros((len(f.key), k))
    np.add.at(counts, (words.index, truth), 1)
    common = np.unique(np.concatenate([np.argsort(-counts[:, i], kind="stable")[:lexicon_words] for i in range(k)]))
    common = common[counts[common].sum(1) > 1]
    common = common[np.argsort(f.key[common])]
    share = counts[common] / np.maximum(counts[common].sum(1, keepdims=True), 1)
    field = Field(languages, np.zeros((_BUCKETS, k), np.float32), np.zeros((k, k), np.float32), f.key[common],
                  (share > 0.5).astype(np.float32), np.zeros((k, k), np.float32))
    # Shuffle pieces of 16 words, so that most chains hold several languages.
    _, place = chains(words.row)
    piece = np.cumsum((place % 16 == 0) | (np.diff(words.row, prepend=-1) != 0)) - 1
    order = np.argsort(np.random.default_rng(seed).permutation(piece[-1] + 1)[piece], kind="stable")
    index, truth = words.index[order], truth[order]
    chain, place = chains(np.zeros(len(index), np.int64))
    target = np.eye(k, dtype=np.float32)[truth]
    follows = np.flatnonzero(place > 0)
    seen_pairs = np.zeros((k, k))
    np.add.at(seen_pairs, (truth[follows - 1], truth[follows]), 1)
    member = field.membership(f.key)
    slots = [np.zeros((2, *x.shape), np.float64) for x in (field.weights, field.transitions, field.lexicon_weights)]
    for t in range(1, rounds + 1):
        got, pairs = field.marginals(field.scores(f)[index], chain, place)
        gap = target - got
        by_word = np.stack([np.bincount(index, gap[:, i], len(f.key)) for i in range(k)], 1)
        slopes = (
            np.stack([np.bincount(f.bucket, by_word[f.word, i], _BUCKETS) for i in range(k)], 1) - 0.5 * field.weights,
            seen_pairs - pairs - 0.5 * field.transitions,
            member.T @ by_word - 0.5 * field.lexicon_weights,
        )
        for values, slope, (mean, square) in zip((field.weights, field.transitions, field.lexicon_weights), slopes, slots, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            values += (0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)).astype(np.float32)
    return field


def predict(field: Field | None, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and share of each text; a text without letters is undetermined with score 0."""
    words = words_of(texts)
    names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if field is None or not len(words.row):
        return names, best
    scores = field.scores(features_of(words.distinct))
    chain, place = chains(words.row)
    got, _ = field.marginals(scores[words.index], chain, place, words.row[place == 0])
    shares = np.stack([np.bincount(words.row, got[:, i], len(texts)) for i in range(len(field.languages))], 1)
    total = shares.sum(1)
    for i in np.flatnonzero(total > 0).tolist():
        top = int(shares[i].argmax())
        names[i], best[i] = field.languages[top], min(1.0, shares[i, top] / total[i])
    return names, best


def known_share(field: Field, texts: pa.Array) -> np.ndarray:
    """How many of each text's letter features the field has learned, from about 0 for a foreign script to 1.

    Features share buckets; the share that unknown ones hit by chance is taken off.
    """
    words = words_of(texts)
    f, learned = features_of(words.distinct), field.weights.any(1)
    by_word = np.bincount(f.word, learned[f.bucket], len(f.key)) / np.maximum(np.bincount(f.word, minlength=len(f.key)), 1)
    n = np.bincount(words.row, minlength=len(texts))
    share, chance = np.bincount(words.row, by_word[words.index], len(texts)) / np.maximum(n, 1), learned.mean()
    return np.clip((share - chance) / max(1 - chance, 1e-9), 0, 1)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", per_language: int = 200) -> Field | None:
    """Fit a field on up to ``per_language`` whole texts of each label, chosen by a hash of their key.

    Rows without text or label are left out.  Returns None when no labelled
    text holds a word.
    """
    rank = Window.partitionBy(label).orderBy(F.xxhash64(F.col(key)), F.col(key))
    chosen = (
        labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(key, label)
        .withColumn("__rank", F.row_number().over(rank)).where(F.col("__rank") <= per_language).select(key)
    )
    rows = labelled.join(F.broadcast(chosen), key, "left_semi").select(key, text, label).toPandas()
    rows = rows.dropna(subset=[text, label]).sort_values([key, text])
    rows = rows[rows[text].str.contains(r"[^\W\d_]", regex=True)] if len(rows) else rows
    return fit(pa.array(rows[text], pa.string()), rows[label].tolist()) if len(rows) else None


def identify(docs: DataFrame, field: Field | None, text: str = "text", keep=None, known: str | None = None) -> DataFrame:
    """Append ``lang_pred`` and ``score``, the share of the text's words in that language.

    NULL texts and texts without letters are ``und`` with score 0.  Columns
    already so named are replaced.  ``known`` names a further column for the
    share of the text's letter features that the field has learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(texts: pa.Array) -> list[pa.Array]:
        names, scores = predict(shared.value, texts)
        found = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        if known:
            found.append(pa.array(known_share(shared.value, texts) if shared.value else np.zeros(len(texts))))
        return found

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    if known:
        fields.append(StructField(known, DoubleType()))
    return map_texts(docs, run, fields, text=text, keep=keep)


def held_out_language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a field that has not seen the held-out third."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    return identify(docs, train(docs.where(~F.col("held_out"))), keep=["doc_id", "held_out"])
