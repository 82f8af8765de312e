"""Count word pieces by greedy longest match in one pass over each word.

The vocabulary becomes a trie with failure links. Where a word leaves the trie, the link leads to the
node of what is left after the longest pieces are taken, and the number of pieces taken on the way is
stored with it. So a word's piece count needs no look back and no pieces are built.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Symbol after the last byte of a word.
WORD_END = 256
#: Counts of so many different words are remembered per task.
REMEMBERED = 500_000


def piece_symbols(pieces: Iterable[str], word_end: str) -> Iterator[tuple[int, ...]]:
    """Bytes of byte-level pieces, whose printable bytes stand for themselves and others for 256 and up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable}
    shown |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    for piece in pieces:
        ends = bool(word_end) and piece.endswith(word_end)
        body = piece[:len(piece) - len(word_end)] if ends else piece
        if body and all(c in shown for c in body):
            yield (*[shown[c] for c in body], *[WORD_END] * ends)


class PieceCounter:
    """The automaton. A word that the pieces cannot spell counts as one unknown piece."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]) -> None:
        children: list[dict[int, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                node = children[node][symbol]
            whole.add(node)
        whole.discard(0)
        self.children = children
        self.link: list[int] = [-1] * len(children)
        self.popped = [0] * len(children)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, node in children[parent].items():
                waiting.append(node)
                if node in whole:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                to, taken = self.link[parent], self.popped[parent]
                while to >= 0 and symbol not in children[to]:
                    taken += self.popped[to]
                    to = self.link[to]
                if to >= 0:
                    self.link[node], self.popped[node] = children[to][symbol], taken

    def count(self, word: bytes) -> int:
        node = taken = 0
        for symbol in (*word, WORD_END):
            while symbol not in self.children[node]:
                taken += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.children[node][symbol]
        while node:
            taken += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return taken


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of word pieces of whole texts: ``doc_id``, ``n_words`` and ``n_tokens``.

    ``vocabulary`` is a tokenizer file with byte-level pieces and a word-end mark, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``; its own pattern splits the composed,
    lower-cased text into words. The driver reads it and sends it to the tasks, so its size (some
    10,000 pieces) is all that is sent. A null or blank text has no tokens.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        spec = json.load(file)
    splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
    shared = docs.sparkSession.sparkContext.broadcast(
        (splits[0], list(spec["model"]["vocab"]), spec["model"]["end_of_word_suffix"] or ""))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, pieces, word_end = shared.value
        find, counter = regex.compile(pattern).findall, PieceCounter(piece_symbols(pieces, word_end))
        known: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = Counter(find(unicodedata.normalize("NFC", text.as_py() or "").lower()))
                if len(known) > REMEMBERED:
                    known.clear()
                total = 0
                for word, times in words.items():
                    n = known.get(word)
                    if n is None:
                        n = known[word] = counter.count(word.encode())
                    total += n * times
                n_words.append(words.total())
                n_tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")
