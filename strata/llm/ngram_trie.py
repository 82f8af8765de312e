"""Language-model scores from an n-gram trie kept in compact, memory-mapped levels.

Level k holds the n-grams of k words as children of their first k - 1 words. The children of a
context lie together, sorted by word, so one monotone pointer per context is all the structure there
is; pointers are stored in Elias-Fano form (about two bits each plus low bits), probabilities
quantised to 16 bits. A lookup reads a context's two pointers and searches its range for the word.

Spark counts the n-grams of all training texts and writes each level in parts, as Arrow files in the
shared folder, which tasks map into memory when they score. A part holds a range of contexts; a very
frequent context has parts of its own, each for a range of following words. Counts travel once, from
the tasks that read the texts to the task that writes their part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.array_files import map_arrays, write_arrays
from strata.llm.words import hash_words
from strata.session import shared_dir

#: Training tokens whose n-grams make one part of a level, on average, and that make a context a frequent one.
PART_TOKENS = 4_000_000
#: Tokens looked up together; repeated words in a block cost one lookup.
BLOCK_TOKENS = 1_000_000
#: Tokens whose n-grams a task adds up before it hands them on.
HANDED_TOKENS = 2_000_000
#: The token after the last word of a text. It is also the context of the first word.
END = np.uint64(1)
#: Quantised log10 probabilities cover this many powers of ten.
DECADES = 16.0
LN10 = np.log(10)

_BIT_COUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)
_NTH_BIT = np.array([([k for k in range(8) if b >> k & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


def quantise(log10: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(-log10 / DECADES, 0, 1) * 65535).astype(np.uint16)


def restore(code: np.ndarray) -> np.ndarray:
    return code * (-DECADES / 65535)


class Pointers:
    """A monotone sequence in Elias-Fano form with vectorised access."""

    def __init__(self, shift: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray) -> None:
        self.shift, self.low, self.high, self.ones = shift, low, high, ones

    @classmethod
    def encode(cls, values: np.ndarray) -> Pointers:
        shift = min(8, max(0, int(values[-1] // len(values)).bit_length() - 1))
        at = (values >> shift) + np.arange(len(values))
        bits = np.zeros((int(at[-1]) // 64 + 1) * 64, bool)
        bits[at] = True
        high = np.packbits(bits, bitorder="little")
        per_word = _BIT_COUNT[high].reshape(-1, 8).sum(axis=1, dtype=np.int64)
        return cls(shift, (values & ((1 << shift) - 1)).astype(np.uint8) if shift else np.zeros(0, np.uint8),
                   high, (np.cumsum(per_word) - per_word).astype(np.uint32))

    def __getitem__(self, k: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, k.astype(np.uint32), "right") - 1  # of one type, else all are converted
        left = k - self.ones[word]
        octets = self.high.reshape(-1, 8)[word]
        up_to = np.cumsum(_BIT_COUNT[octets], axis=1, dtype=np.int64)
        which = (up_to <= left[:, None]).sum(axis=1)
        row = np.arange(len(k))
        before = np.where(which > 0, up_to[row, which - 1], 0)
        value = word * 64 + which * 8 + _NTH_BIT[octets[row, which], left - before] - k
        return (value << self.shift) + self.low[k] if self.shift else value


@dataclass
class Part:
    """Children of a range of contexts. ``backoff`` is per context, the rest per child."""

    pointers: Pointers
    words: np.ndarray
    counts: np.ndarray | None
    chance: np.ndarray | None
    backoff: np.ndarray | None

    @classmethod
    def open(cls, folder: str, part: int) -> Part:
        """Map a part into memory for as long as it is in use, so a model may be larger than memory."""
        raw = map_arrays(f"{folder}/{part}.arrow", {"counts": np.uint32, "ones": np.uint32, "words": np.uint32,
                                                    "chance": np.uint16, "backoff": np.uint16})
        return cls(Pointers(int(raw["shift"][0]), raw["low"], raw["high"], raw["ones"]),
                   raw["words"], raw.get("counts"), raw.get("chance"), raw.get("backoff"))

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Index of each (context, word), or -1: the successor of the word in its context's range."""
        of, different = pd.factorize(context)
        low, end = self.pointers[different][of], self.pointers[different + 1][of]
        high, open_ = end.copy(), np.flatnonzero(low < end)
        while len(open_):
            a, b = low[open_], high[open_]
            middle = (a + b) >> 1
            less = self.words[middle] < word[open_]
            a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
            low[open_], high[open_] = a, b
            open_ = open_[a < b]
        found = low < end
        found[found] = self.words[low[found]] == word[found]
        return np.where(found, low, -1)


_NONE = np.zeros(0, np.int64)


@dataclass(frozen=True)
class Layout:
    """Which part holds a child: part p has the contexts from p * span on, apart from the frequent ones.

    Each of those (``frequent``, seen ``times``) has ``slices`` parts of its own from ``part`` on, for equal
    ranges of the ``words`` that may follow.
    """

    span: int
    words: int
    ordinary: int
    frequent: np.ndarray = field(default_factory=lambda: _NONE)
    times: np.ndarray = field(default_factory=lambda: _NONE)
    slices: np.ndarray = field(default_factory=lambda: _NONE)

    @property
    def part(self) -> np.ndarray:
        return self.ordinary + np.cumsum(self.slices) - self.slices

    def among_frequent(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each context is a frequent one, and which."""
        if not len(self.frequent):
            return np.zeros(len(context), bool), np.zeros(len(context), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, context), len(self.frequent) - 1)
        return self.frequent[at] == context, at

    def place(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part of every child, or -1 without a context, and its context as counted within the part."""
        own, at = self.among_frequent(context)
        part, local = np.where(context >= 0, context // self.span, -1), context % self.span
        if own.any():
            within = np.minimum(word[own].astype(np.int64), self.words - 1)
            part[own] = self.part[at[own]] + within * self.slices[at[own]] // self.words
            local[own] = 0
        return part, local


@dataclass(frozen=True)
class Level:
    """Where a level's parts are: ``first`` is the index of a part's first child.

    ``shared`` holds the backoff of the contexts that have several parts, ``often`` the index and count of
    children that will be frequent contexts.
    """

    folder: str
    layout: Layout
    first: dict[int, int]
    shared: np.ndarray
    often: tuple[np.ndarray, np.ndarray]

    def _parts(self, context: np.ndarray, word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        part, local = self.layout.place(context, word)
        order = _order_of_parts(part)
        met, edges = np.unique(part[order], return_index=True)
        for p, at in zip(met.tolist(), np.split(order, edges[1:])):
            if p in self.first:
                yield p, at, local[at]

    def find(self, context: np.ndarray, word: np.ndarray, weigh: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of each (context, word) or -1, its count (single words) or log10 chance, and the context's backoff.

        Without ``weigh`` only the index is looked up. Backoff is the log10 weight that a context leaves to shorter ones; one without children leaves all.
        """
        index, value, backoff = np.full(len(context), -1), np.zeros(len(context)), np.zeros(len(context))
        for p, at, local in self._parts(context, word):
            part = Part.open(self.folder, p)
            found = part.find(local, word[at])
            hit = found >= 0
            index[at[hit]] = found[hit] + self.first[p]
            if not weigh:
                continue
            value[at[hit]] = part.counts[found[hit]] if part.chance is None else restore(part.chance[found[hit]])
            if part.backoff is not None:
                backoff[at] = restore(part.backoff[local])
        own, which = self.layout.among_frequent(context)
        backoff[own] = self.shared[which[own]]
        return index, value, backoff


@dataclass(frozen=True)
class Model:
    """Levels from single words up; a word's context in the first level is the top ``bits`` of its hash."""

    bits: int
    tokens: int
    distinct: int
    discount: float
    levels: tuple[Level, ...]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index in the first level (or -1) and training count of every token."""
        if not self.levels:
            return np.full(len(hashes), -1), np.zeros(len(hashes))
        back, different = pd.factorize(hashes)
        index, count, _ = self.levels[0].find(*split_hash(different, self.bits))
        return index[back], count[back]

    def single(self, count: np.ndarray) -> np.ndarray:
        """Log10 probability of a token by its training count; all unseen words share one probability."""
        if not self.tokens:
            return np.zeros(len(count))
        unseen = self.discount * self.distinct
        return np.log10(np.where(count > 0, count - self.discount, unseen) / self.tokens)

    def follow(self, word: np.ndarray, chance: np.ndarray | None = None) -> np.ndarray:
        """Index of the longest-order n-gram that ends at each token, or -1; no n-gram spans two texts.

        The token before the first must be an end; so the caller puts one in front. ``chance``, the log10
        probabilities of the tokens by themselves, becomes that after the words before them.
        """
        index, end = word, word == word[0]
        for level in self.levels[1:]:
            of, contexts = pd.factorize(np.concatenate([[-1], index[:-1]]))
            back, pairs = pd.factorize((of << 32) + np.where(word < 0, 0xFFFFFFFF, word))
            index, own, backoff = level.find(contexts[pairs >> 32], (pairs & 0xFFFFFFFF).astype(np.uint32),
                                             weigh=chance is not None)
            if chance is not None:
                chance += backoff[back]
                hit = index[back] >= 0
                chance[hit] = np.logaddexp(own[back[hit]] * LN10, chance[hit] * LN10) / LN10
            index = index[back]
            index[end] = -1  # a text's first word follows the end alone, not the last words of another text
        return index


def split_hash(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Top ``bits`` of a word's hash and the 32 bits below them."""
    return ((hashes >> np.uint64(64 - bits)).astype(np.int64),
            (hashes >> np.uint64(32 - bits)).astype(np.uint32))


def _token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(ids, starts, tokens) of blocks of texts; an end token follows the words of each text."""
    ids: list = []
    sizes: list[np.ndarray] = []
    tokens: list[np.ndarray] = []

    def block() -> tuple[list, np.ndarray, np.ndarray]:
        size = np.concatenate(sizes)
        return ids, np.cumsum(size) - size, np.concatenate(tokens)

    for batch in (b.slice(a, 1000) for b in batches for a in range(0, b.num_rows, 1000)):
        names = batch.column(0).to_pylist()
        for words in hash_words(batch.column(1)):
            n = len(words.bounds) - 1
            ids += names[words.first:words.first + n]
            sizes.append(np.diff(words.bounds) + 1)
            tokens.append(np.insert(words.hashes, words.bounds[1:], END))
            if sum(map(len, tokens)) >= BLOCK_TOKENS:
                yield block()
                ids, sizes, tokens = [], [], []
    if ids:
        yield block()
    pa.default_memory_pool().release_unused()  # workers stay for later tasks


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, compressed byte by byte: most high bytes are zero."""
    return pa.compress(np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, size * 4, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def _order_of_parts(part: np.ndarray) -> np.ndarray:
    """Stable order of part numbers from -1 on; numpy sorts numbers of 16 bits in linear time."""
    small = len(part) and part.max() < (1 << 16) - 1
    return np.argsort((part + 1).astype(np.uint16) if small else part, kind="stable")


def _add_up(part: np.ndarray, key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``n`` over equal (part, key), in their order."""
    order = np.argsort(key)
    order = order[_order_of_parts(part[order])]
    part, key = part[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (part[1:] != part[:-1]) | (key[1:] != key[:-1])
    first = np.flatnonzero(new)
    return part[first], key[first], np.add.reduceat(n[order], first) if len(first) else n


_COUNTED = "part long, size long, contexts binary, words binary, counts binary"


def _counted(blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Add up blocks of (part, local context, word) and pack them, one row per part met."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def hand_on() -> pa.RecordBatch:
        part, key, n = _add_up(*map(np.concatenate, zip(*held)))
        met, first = np.unique(part, return_index=True)
        edges = np.append(first, len(part)).tolist()
        runs = [(key[a:b], n[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([
            pa.array(met, pa.int64()), pa.array([len(k) for k, _ in runs], pa.int64()),
            pa.array([_packed(np.diff(k >> 32, prepend=0)) for k, _ in runs], pa.binary()),
            pa.array([_packed(k & 0xFFFFFFFF) for k, _ in runs], pa.binary()),
            pa.array([_packed(np.minimum(c, 2**32 - 1)) for _, c in runs], pa.binary())],
            names=["part", "size", "contexts", "words", "counts"])

    for part, local, word in blocks:
        held.append(_add_up(part, (local << 32) + word, np.ones(len(part), np.int64)))
        if sum(len(p) for p, _, _ in held) > HANDED_TOKENS:
            yield hand_on()
            held = []
    if held:
        yield hand_on()


def _write_level(folder: str, counted: DataFrame, layout: Layout, discount: float | None) -> tuple[Level, dict[str, int]]:
    """Write counted n-grams as parts. Only a line per part and the frequent n-grams return, and their sums.

    Of single words (no ``discount``) the counts are kept, of longer n-grams their chances.
    """
    def write(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        key, n = [], []
        for size, contexts, words, counts in zip(*(table[c].to_pylist() for c in ("size", "contexts", "words", "counts"))):
            key.append((np.cumsum(_unpacked(contexts, size).astype(np.int64)) << 32) + _unpacked(words, size))
            n.append(_unpacked(counts, size).astype(np.int64))
        key, n = np.concatenate(key), np.concatenate(n)
        _, key, n = _add_up(np.zeros(len(key), np.int64), key, n)
        context = key >> 32
        shared = part >= layout.ordinary  # one frequent context, whose other children are elsewhere
        kinds = np.bincount(context, minlength=1 if shared else layout.span)
        pointers = Pointers.encode(np.concatenate([[0], np.cumsum(kinds)]))
        arrays = {"shift": np.array([pointers.shift], np.uint8), "low": pointers.low, "high": pointers.high,
                  "ones": pointers.ones, "words": (key & 0xFFFFFFFF).astype(np.uint32)}
        if discount is None:
            arrays |= {"counts": np.minimum(n, 2**32 - 1).astype(np.uint32)}
        else:
            # Whatever follows a context is counted with it, so its children add up to its own count.
            total = (np.array([layout.times[np.searchsorted(layout.part, part, "right") - 1]]) if shared
                     else np.bincount(context, n, len(kinds)))
            arrays |= {"chance": quantise(np.log10((n - discount) / total[context]))}
            if not shared:
                arrays |= {"backoff": quantise(_rest(kinds, total, discount))}
        write_arrays(f"{folder}/{part}.arrow", arrays)
        often = np.flatnonzero(n >= PART_TOKENS)
        return pa.table({"part": [part], "n": [len(n)], "tokens": [int(n.sum())], "once": [int((n == 1).sum())],
                         "twice": [int((n == 2).sum())], "often": [often], "times": [n[often]]})

    written = sorted(counted.groupBy("part").applyInArrow(
        write, "part long, n long, tokens long, once long, twice long, often array<long>, times array<long>").collect())
    sums = {c: sum(r[c] for r in written) for c in ("n", "tokens", "once", "twice")}
    parts, sizes = np.array([r.part for r in written], np.int64), np.array([r.n for r in written], np.int64)
    start = np.cumsum(sizes) - sizes
    often = [np.array(x, np.int64) for x in ([a + i for a, r in zip(start.tolist(), written) for i in r.often],
                                             [t for r in written for t in r.times])]
    owner = np.searchsorted(layout.part, parts[parts >= layout.ordinary], "right") - 1
    kinds = np.bincount(owner, sizes[parts >= layout.ordinary], len(layout.times))
    shared = _rest(kinds, layout.times, discount or 0)
    return Level(folder, layout, dict(zip(parts.tolist(), start.tolist())), shared, tuple(often)), sums


def _rest(kinds: np.ndarray, total: np.ndarray, discount: float) -> np.ndarray:
    """Log10 of the weight left to shorter contexts by one with so many kinds of followers; none leave it all."""
    return np.log10(np.clip(np.where(kinds > 0, discount * kinds / np.maximum(total, 1), 1), 1e-12, 1))


def train(texts: DataFrame, order: int = 3) -> Model:
    """Count the n-grams of all ``texts`` (``doc_id``, ``text``) and store them as a trie.

    All n-grams are kept, from one occurrence on. Probabilities are smoothed by absolute discounting and
    interpolated with those of the shorter n-gram.
    """
    folder = f"{shared_dir(texts.sparkSession)}/ngrams-{uuid.uuid4().hex}"
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(31, max(8, (size // 16).bit_length()))
    span = max(1, (1 << bits) * PART_TOKENS // max(PART_TOKENS, size // 6))
    layout = Layout(span, 1 << 32, -(-(1 << bits) // span))

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for _, _, tokens in _token_blocks(batches):
                context, word = split_hash(tokens, bits)
                yield *layout.place(context, word), word
        return _counted(blocks())

    level, sums = _write_level(f"{folder}/1", texts.mapInArrow(words, _COUNTED), layout, None)
    if not sums["n"]:
        return Model(1, 0, 0, 0.5, ())
    discount = max(0.1, min(0.9, sums["once"] / max(1, sums["once"] + 2 * sums["twice"])))
    model = Model(bits, sums["tokens"], sums["n"], discount, (level,))
    contexts = sums["n"]
    for k in range(2, order + 1):
        parts = max(1, model.tokens // PART_TOKENS)
        span = -(-contexts // parts)
        often, times = model.levels[-1].often
        layout = Layout(span, model.distinct, -(-contexts // span), often, times, -(-times // PART_TOKENS))

        def ngrams(batches: Iterable[pa.RecordBatch], model: Model = model, layout: Layout = layout) -> Iterator[pa.RecordBatch]:
            def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
                for _, _, tokens in _token_blocks(batches):
                    word, _ = model.look_up(np.concatenate([[END], tokens]))
                    context, word = model.follow(word)[:-1], word[1:]
                    use = context >= 0
                    yield *layout.place(context[use], word[use]), word[use]
            return _counted(blocks())

        level, sums = _write_level(f"{folder}/{k}", texts.mapInArrow(ngrams, _COUNTED), layout, discount)
        model = Model(bits, model.tokens, model.distinct, discount, (*model.levels, level))
        contexts = sums["n"]
        if not contexts:
            break
    return model


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Words are split at ASCII white space with A-Z lower-cased; a null text is empty and still has its
    end token. ``base_score`` adds up log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, with c a
    token's count among the N training tokens and V their distinct number; ``score`` is the log10
    probability of the text under the model.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, starts, tokens in _token_blocks(batches):
            word, n = model.look_up(np.concatenate([[END], tokens]))
            chance = model.single(n)
            model.follow(word, chance)
            n = n[1:]
            base = np.log10((n + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
            size = np.diff(np.append(starts, len(tokens)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(size), pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(ids), model.tokens, np.int64)), pa.array(np.add.reduceat(base, starts)),
                 pa.array(np.add.reduceat(chance[1:], starts))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Train on nine tenths of the documents and score them all; ``held_out`` marks the other tenth."""
    is_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = train(docs.where(~is_out).select("doc_id", "text"))
    return score_texts(docs, model).select("doc_id", is_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                           "base_score", "score")
