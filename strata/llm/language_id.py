"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in segments of a fixed length, once forwards and once backwards, and
gives every position probabilities of all languages. A document's probabilities are the mean over
all its positions. The network is trained in numpy by backpropagation through time on a bounded
sample, then sent to the tasks (a few kilobytes), which label whole texts in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import chunks, text_buffers

#: Bytes that the network reads in one go; longer texts are read as many segments.
SEGMENT = 48
HIDDEN = 8
#: Segments labelled at once; their states then stay in a core's cache.
BATCH = 2048
UNDETERMINED = "und"
#: A text whose best language has a lower score is in none of the languages, ...
LEAST_SCORE = 0.5
#: ... unless more than this share of held-out labelled documents would score as low.
CLEAN_LOSS = 0.001

_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; fractions and numbers in circles are none."""
    return any(m[0].isalpha() for m in _WORD_CHARACTER.finditer(text or ""))


@dataclass
class LanguageModel:
    """Weights by direction (forwards, backwards) and by part of the cell (gate, candidate)."""

    languages: list[str]
    inputs: np.ndarray  # (2, 2, 256, HIDDEN): what each byte adds
    states: np.ndarray  # (2, 2, HIDDEN, HIDDEN): what the state before adds
    output: np.ndarray  # (2 * HIDDEN + 1, languages): reads both states


def _sweep(inputs: np.ndarray, states: np.ndarray, text: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Run one direction over segments (SEGMENT x batch); returns states per step and what training needs."""
    h = np.zeros((text.shape[1], HIDDEN), np.float32)
    out = np.empty((*text.shape, HIDDEN), np.float32)
    half, trace = np.float32(0.5), []
    for t, byte in enumerate(text):
        gate = np.take(inputs[0], byte, axis=0, mode="clip")
        gate += h @ states[0]
        # The gate is a logistic function: (1 + tanh(v / 2)) / 2.
        gate *= half
        np.tanh(gate, out=gate)
        gate *= half
        gate += half
        u = h @ states[1]
        new = np.take(inputs[1], byte, axis=0, mode="clip")
        new += gate * u
        np.tanh(new, out=new)
        if keep:
            trace.append((h, u, gate, new))
        np.subtract(new, h, out=out[t])
        out[t] *= gate
        out[t] += h
        h = out[t]
    return out, trace


def _position_probabilities(model: LanguageModel, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """(languages, SEGMENT * batch)."""
    scores = model.output[:HIDDEN].T @ ahead.reshape(-1, HIDDEN).T
    scores += model.output[HIDDEN:-1].T @ back.reshape(-1, HIDDEN).T
    scores += model.output[-1][:, None]
    np.minimum(scores, np.float32(60), out=scores)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _both_ways(model: LanguageModel, text: np.ndarray, keep: bool = False) -> tuple:
    text = text.astype(np.intp)
    ahead, a = _sweep(model.inputs[0], model.states[0], text, keep)
    back, b = _sweep(model.inputs[1], model.states[1], text[::-1], keep)
    return ahead, np.ascontiguousarray(back[::-1]), a, b


def _backward(states: np.ndarray, text: np.ndarray, trace: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time for one direction: gradients of its inputs and states."""
    d_states, carry = np.zeros_like(states), np.zeros_like(d_out[0])
    d_cell = np.empty((2, *d_out.shape), np.float32)
    for t in range(len(text) - 1, -1, -1):
        h, u, gate, new = trace[t]
        d = d_out[t] + carry
        d_new = d * gate * (1 - new * new)
        d_gate = (d * (new - h) + d_new * u) * gate * (1 - gate)
        d_cell[0, t], d_cell[1, t] = d_gate, d_new
        d_states[0] += h.T @ d_gate
        d_states[1] += h.T @ (d_new * gate)
        carry = d * (1 - gate) + d_gate @ states[0].T + (d_new * gate) @ states[1].T
    flat = text.ravel()
    columns = d_cell.reshape(2, -1, HIDDEN)
    d_inputs = [[np.bincount(flat, columns[part, :, k], 256) for k in range(HIDDEN)] for part in (0, 1)]
    return np.array(d_inputs).transpose(0, 2, 1), d_states


def train(segments: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 250, batch: int = 192,
          rate: float = 0.03, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled segments (n x SEGMENT bytes, zero-padded) with Adam."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, *[rng.normal(0, 0.3, shape).astype(np.float32) for shape in (
        (2, 2, 256, HIDDEN), (2, 2, HIDDEN, HIDDEN), (2 * HIDDEN + 1, len(languages)))])
    weights = [model.inputs, model.states, model.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(segments), batch)
        text = segments[rows].T.copy()
        ahead, back, a, b = _both_ways(model, text, keep=True)
        error = _position_probabilities(model, ahead, back).T.reshape(*text.shape, -1)
        error[:, np.arange(batch), labels[rows]] -= 1
        error *= (text != 0)[:, :, None] / np.float32(max(1, np.count_nonzero(text)))
        flat = error.reshape(-1, len(languages))
        d_output = np.concatenate([ahead.reshape(-1, HIDDEN).T @ flat, back.reshape(-1, HIDDEN).T @ flat,
                                   flat.sum(axis=0)[None]])
        in_a, st_a = _backward(model.states[0], text, a, error @ model.output[:HIDDEN].T)
        in_b, st_b = _backward(model.states[1], text[::-1], b, (error @ model.output[HIDDEN:-1].T)[::-1])
        slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, [np.stack([in_a, in_b]), np.stack([st_a, st_b]), d_output], mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= slow * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_on(labelled: DataFrame, docs_per_language: int = 300, slices: int = 8) -> LanguageModel:
    """Train on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Of each language, the ``docs_per_language`` documents with the smallest hash of their id give
    ``slices`` segments each, from all over the text. Rows without text or label are left out.
    """
    by_hash = Window.partitionBy("lang").orderBy("hash")
    # First the smallest of each of 64 shares, so that a frequent language is not sorted in one task.
    of_share = Window.partitionBy("lang", F.pmod("hash", F.lit(64))).orderBy("hash")
    start = F.transform(F.sequence(F.lit(1), F.lit(slices)),
                        lambda k: 1 + F.pmod(F.xxhash64("doc_id", k), F.greatest(F.length("text") - SEGMENT, F.lit(1))))
    rows = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL AND length(text) > 0")
        .withColumn("hash", F.xxhash64("doc_id"))
        .withColumn("place", F.row_number().over(of_share)).where(F.col("place") <= docs_per_language)
        .select("lang", "hash", F.transform(start, lambda s: F.substring("text", s, F.lit(SEGMENT))).alias("parts"))
        .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= docs_per_language)
        .select("lang", F.explode("parts").alias("part")).orderBy("lang", "part").collect()
    )
    if not rows:
        return LanguageModel([], *[np.zeros(0, np.float32)] * 3)
    languages = sorted({r.lang for r in rows})
    raw = b"".join(r.part.encode()[:SEGMENT].ljust(SEGMENT, b"\0") for r in rows)
    place = {name: i for i, name in enumerate(languages)}
    return train(np.frombuffer(raw, np.uint8).reshape(-1, SEGMENT), np.array([place[r.lang] for r in rows]), languages)


def document_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean language probabilities over all bytes of each text (texts x languages)."""
    bounds, data = text_buffers(texts)
    total = np.zeros((len(texts), len(model.languages)))
    for first, last in chunks(bounds, SEGMENT * BATCH):
        length = np.diff(bounds[first:last + 1])
        count = -(-length // SEGMENT)
        owner = np.repeat(np.arange(last - first), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        begin = bounds[first + owner] + place * SEGMENT
        size = np.minimum(SEGMENT, bounds[first + owner + 1] - begin)
        for a in range(0, len(owner), BATCH):
            part = slice(a, a + BATCH)
            at = begin[part] + np.arange(SEGMENT)[:, None]
            real = np.arange(SEGMENT)[:, None] < size[part]
            text = np.where(real, data[np.minimum(at, len(data) - 1)], 0)
            ahead, back, _, _ = _both_ways(model, text)
            sums = (_position_probabilities(model, ahead, back).reshape(-1, *text.shape) * real).sum(axis=1)
            np.add.at(total, first + owner[part], sums.T)
    return total / np.maximum(np.diff(bounds), 1)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label whole texts: ``doc_id``, ``lang_pred`` and ``score`` (the label's probability).

    A null text, or one without any letter, gets ``und`` and score 0, as does everything if the model
    was trained on nothing. Only ``doc_id`` and ``text`` of ``docs`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value.languages, UNDETERMINED]
        for batch in batches:
            texts = batch.column(1)
            lettered = np.array([has_letter(t) for t in texts.to_pylist()], bool)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1 and len(texts):
                p = document_probabilities(shared.value, texts)
                best = np.where(lettered, p.argmax(axis=1), best)
                score = np.where(lettered, p.max(axis=1).clip(0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[i] for i in best], pa.string()), pa.array(score, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(parts: int, part: int):
    """Whether a document is held out: one of ``parts`` parts by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def languages_of_documents(docs: DataFrame) -> DataFrame:
    """Train on three quarters of the documents and label them all; ``held_out`` marks the rest."""
    is_out = F.coalesce(held_out(4, 2), F.lit(False))
    model = train_on(docs.where(~is_out).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select("doc_id", is_out.alias("held_out"), "lang_pred", "score")


def documents_in_a_language(docs: DataFrame) -> DataFrame:
    """The documents of ``docs``, all columns, without those in no language at all.

    These are texts without a letter and those that the network finds in none of its languages. The score
    needed is ``LEAST_SCORE``, or less if that would drop more than ``CLEAN_LOSS`` of the held-out labelled
    documents. Without any label to learn from, every text with a letter stays.
    """
    if docs.where("text IS NOT NULL AND lang IS NOT NULL AND length(text) > 0").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages_of_documents(docs).checkpoint()
    sure = F.col("lang_pred") != UNDETERMINED
    clean = found.where(sure & F.col("held_out")).join(docs.where("lang IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
    lowest = clean.agg(F.percentile_approx("score", CLEAN_LOSS, 10_000)).first()[0]
    needed = min(LEAST_SCORE, lowest or 0.0)
    return docs.join(found.where(~sure | (F.col("score") < needed)).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
