"""Find benchmark questions inside documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units after numbers and names turn into typed placeholders. Only capitals
tell names, and these also open sentences and get lost in lower-cased copies, so a text has three
templates: without names, with capitalised words inside a sentence as names, and with all capitalised words as
names. Windows of the templates are joined by hash with those of the benchmark. A document
that holds most windows of an item is contaminated, provided its values fill the item's slots
consistently: the same value in the item must be the same value in the document.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.filters import build_filter, may_contain
from strata.llm.words import chunks, find_words, hash_spans, text_buffers, windows

#: Words that are units when they follow a number.
UNITS = ("%", "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "ms", "min", "h", "inch", "inches", "feet", "foot", "ft",
         "yard", "yards", "mile", "miles", "meter", "meters", "metre", "metres", "gram", "grams", "pound", "pounds", "lb", "lbs",
         "ounce", "ounces", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute",
         "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "cent", "cents",
         "dollar", "dollars", "euro", "euros", "percent", "degrees", "kmh", "mph", "kb", "mb", "gb", "tb")
#: Fewest words of a window that are no placeholders; windows with fewer say too little.
LITERALS = 3

_NUMBER, _UNIT, _NAME = np.uint64(2), np.uint64(3), np.uint64(4)
_word_bytes = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_stops = np.array([chr(b) in '\n.!?:;"|' for b in range(256)])
_SCHEMA = "id long, place long, window long, words array<long>, open long, named boolean"


def _hash_of(words: tuple[str, ...]) -> np.ndarray:
    raw = [w.encode() for w in words]
    end = np.cumsum([len(w) for w in raw])
    return hash_spans(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], end[:-1]]), end)


_units = _hash_of(UNITS)


def canonical_words(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(first word of each text, word hashes, hashes of each template) of texts that start at offsets ``at``.

    The templates go from the one without names to the one with most.
    """
    begin, end = find_words(text, at, _word_bytes)
    # Accented capitals are two bytes; adding 32 to the second gives the small letter.
    small = text.copy()
    small[1:] += 32 * ((text[:-1] == 0xC3) & (text[1:] <= 0x9E) & (text[1:] != 0x97)).astype(np.uint8)
    bounds, hashes = np.searchsorted(begin, at), hash_spans(small, begin, end)
    if not len(begin):
        return bounds, hashes, [hashes] * 3
    first, second, third = (text[np.minimum(begin + k, len(text) - 1)] for k in range(3))
    number = (first >= 48) & (first <= 57)
    unit = np.zeros(len(begin), bool)
    unit[1:] = number[:-1]
    unit[unit] = np.isin(hashes[unit], _units)
    # Names: a capital, accented or not, before a small letter of A-Z, and not after a stop.
    capital = (first >= 65) & (first <= 90) & (second >= 97) & (second <= 122)
    capital |= (first == 0xC3) & (second <= 0x9E) & (third >= 97) & (third <= 122)
    stops = np.concatenate([[0], np.cumsum(_stops[text])])
    inner = np.zeros(len(begin), bool)
    inner[1:] = stops[begin[1:]] == stops[end[:-1]]
    inner[bounds[:-1][bounds[:-1] < len(begin)]] = False
    capital &= end - begin > 1
    return bounds, hashes, [np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], hashes)
                            for name in (np.zeros(len(begin), bool), capital & inner, capital)]


def template_windows(texts: DataFrame, size: int, members: np.ndarray | None = None) -> DataFrame:
    """Template windows of all whole texts (columns id, text): ``id``, ``place``, ``window``, ``words``, ``open`` and ``named``.

    ``place`` counts words from the start of the text; a place has up to three windows, one per template that
    differs there. ``words`` has the hashes of the window's words, and bit k of ``open`` says that word k is a
    placeholder in any template. ``named`` is whether the place has a window with names inside a sentence as
    placeholders. With ``members``, only windows that pass this filter are returned.
    """
    known = None if members is None else texts.sparkSession.sparkContext.broadcast(members)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column(1))
            for a, b in chunks(offsets):
                bounds, words, templates = canonical_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                owner = np.repeat(np.arange(a, b), np.diff(bounds))
                n = max(0, len(words) - size + 1)
                whole = owner[:n] == owner[len(owner) - n:]
                found = [windows(template, size) for template in templates]
                good = []
                for template in templates:
                    literal = np.concatenate([[0], np.cumsum(template == words)])
                    good.append(whole & (literal[size:size + n] - literal[:n] >= LITERALS))
                named = good[1]
                good = [good[0], good[1] & (found[1] != found[0]), good[2] & (found[2] != found[1])]
                for window, use in zip(found, good):
                    at = np.flatnonzero(use if known is None else use & may_contain(known.value, window))
                    span = at[:, None] + np.arange(size)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owner[at])).cast(pa.int64()), pa.array(at - bounds[owner[at] - a], pa.int64()),
                         pa.array(window[at].view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()),
                                                  pa.array(words[span].ravel().view(np.int64))),
                         pa.array((templates[2] != words)[span] @ (1 << np.arange(size)), pa.int64()),
                         pa.array(named[at])],
                        names=["id", "place", "window", "words", "open", "named"])

    return texts.mapInArrow(run, _SCHEMA)


def _occurrences(at: np.ndarray, place: np.ndarray) -> list[list[int]]:
    """Split matches (word ``at`` of a document, ``place`` in the item) into copies of the item.

    A copy goes through the item from front to back, so a step back starts the next one. Each word of the
    document takes part once.
    """
    runs: list[list[int]] = [[]]
    last = -1
    for _, same in itertools.groupby(np.lexsort((place, at)).tolist(), at.__getitem__):
        rows = list(same)
        row = next((k for k in rows if place[k] > last), None)
        if row is None:
            runs.append([])
            row = rows[0]
        runs[-1].append(row)
        last = place[row]
    return runs


def _agreement(slots: np.ndarray, values: np.ndarray) -> float:
    """Share of slots whose value has its most frequent counterpart; 1 without slots."""
    if not len(slots):
        return 1.0
    pairs, n = np.unique(np.stack([slots, values]), axis=1, return_counts=True)
    return float(np.maximum.reduceat(n, np.unique(pairs[0], return_index=True)[1]).sum() / len(slots))


def _judge(share: float):
    """Slot agreement of one document and item: the best of its copies, or of all matches together."""
    def judge(pair: pa.Table) -> pa.Table:
        at, place, opened = (pair[k].to_numpy() for k in ("at", "place", "open"))
        item, words = (pair[k].combine_chunks().flatten().to_numpy().reshape(len(at), -1) for k in ("item_words", "words"))
        is_slot = (opened[:, None] >> np.arange(item.shape[1]) & 1).astype(bool)
        named = pair["named"].to_numpy()
        runs = _occurrences(at, place)
        n_places, n_named = pair["n_places"][0].as_py(), pair["n_named"][0].as_py()
        whole = [run for run in runs if len(run) >= share * n_places or 0 < share * n_named <= named[run].sum()]
        best = max(_agreement(item[rows][is_slot[rows]], words[rows][is_slot[rows]]) for rows in [sum(runs, []), *whole])
        return pa.table({"doc_id": pair["doc_id"][:1], "item_id": pair["item_id"][:1], "coverage": pair["coverage"][:1],
                         "slot_agreement": [best]})
    return judge


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.75,
                       agreement: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id``, ``coverage``, ``slot_agreement``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; null texts are empty. Words are
    runs of ASCII letters, digits and non-ASCII characters without regard to the case of Latin letters. ``coverage`` is the
    share of the item's windows of ``size`` words that the document holds in any of their templates, at least
    ``share``; it is taken over all windows and over those that still say enough with names left open, and the higher counts. ``slot_agreement`` is the share of the item's slots whose value is matched by its most frequent
    counterpart, at least ``agreement`` (1 without slots). A document can hold several copies of an item, each filled
    in its own way, so every copy that has ``share`` of the windows is judged by itself and the best one counts.
    An item without id goes by a negative number made from its text.
    Items without a window of ``LITERALS`` plain words are too short or too general to be found.
    """
    named = F.coalesce("item_id", -1 - F.xxhash64("text").bitwiseAND(2**62 - 1))
    items = template_windows(benchmark.select(named.alias("item_id"), "text"), size).withColumnsRenamed(
        {"id": "item_id", "words": "item_words"}).checkpoint()

    def places(name: str) -> list[Column]:
        return [F.size(F.collect_set("place")).alias(f"{name}_places"),
                F.size(F.collect_set(F.when(F.col("named"), F.col("place")))).alias(f"{name}_named")]

    sizes = items.groupBy("item_id").agg(*places("n"))
    hits = (
        template_windows(docs.select("doc_id", "text"), size, build_filter(items.select("window")))
        .select(F.col("id").alias("doc_id"), F.col("place").alias("at"), "window", "words")
        .join(items, "window").checkpoint()
    )
    held = (
        hits.groupBy("doc_id", "item_id").agg(*places("held")).join(sizes, "item_id")
        .withColumn("coverage", F.greatest(F.col("held_places") / F.col("n_places"),
                                           F.when(F.col("n_named") > 0, F.col("held_named") / F.col("n_named"))))
        .where(F.col("coverage") >= share)
    )
    return (
        hits.join(held, ["doc_id", "item_id"]).groupBy("doc_id", "item_id")
        .applyInArrow(_judge(share), "doc_id long, item_id long, coverage double, slot_agreement double")
        .where(F.col("slot_agreement") >= agreement)
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of ``docs``, all columns, that hold no benchmark item."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
