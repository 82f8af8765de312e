"""Spelling variants of corpus words, found through an index of variable-length grams.

From every position of a word starts one gram: the shortest piece of three to five characters that few
words hold. A dictionary of the frequent pieces decides how long a gram gets; it is all the tasks have
to share, and its size is bounded. One edit of a word touches only the grams that cover it. So two words
one edit apart keep their other grams in common, and each shows one of these among its rarest grams if
it lists one more of them than an edit can touch. Only words that meet in such a list are compared.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir

#: Lengths of grams. A word needs two characters more than the longest gram, so that one edit spares a gram.
SHORTEST, LONGEST = 3, 5
MIN_LENGTH = LONGEST + 2
#: Pieces of one length that may count as frequent: bounds the dictionary, whatever the number of words.
FREQUENT = 50_000
#: A piece that fewer words hold needs no longer gram.
FEW_WORDS = 20
#: A form is this many times as frequent as its variant.
FORM_RATIO = 10
#: Different strings counted together in a task before they are handed on.
COUNTED = 400_000

_END = "\0"  # after the last character of a word
_RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}")
_LOWER = {c: c + 32 for c in range(65, 91)}


def long_words(text: str | None) -> Iterator[tuple[str, int]]:
    """Runs of 7 or more Latin letters in a text, with A-Z lower-cased, and how often it has them."""
    for run, n in Counter(_RUN.findall(text or "")).items():
        yield run.lower() if run.isascii() else run.translate(_LOWER), n


def _counted(pairs: Callable[[pa.RecordBatch], Iterator[tuple[str, int]]], name: str):
    """A task's counts of strings, added up before the shuffle."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def hand_on() -> pa.RecordBatch:
            return pa.record_batch({name: pa.array(list(counts), pa.string()),
                                    "n": pa.array(list(counts.values()), pa.int64())})

        for batch in (b.slice(a, 200) for b in batches for a in range(0, b.num_rows, 200)):
            for key, n in pairs(batch):
                counts[key] += n
            if len(counts) > COUNTED:
                yield hand_on()
                counts.clear()
        yield hand_on()
    return run


def _count(rows: DataFrame, pairs: Callable[[pa.RecordBatch], Iterator[tuple[str, int]]], name: str) -> DataFrame:
    return rows.mapInArrow(_counted(pairs, name), f"{name} string, n long").groupBy(name).agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) of every word of 7 letters or more over all texts."""
    def pairs(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
        for text in batch.column(0).to_pylist():
            yield from long_words(text)
    return _count(docs.select("text"), pairs, "word")


def frequent_pieces(words: DataFrame, total: int) -> dict[str, int]:
    """Pieces of 3 to 5 characters in many words, with their number of places: the gram dictionary.

    ``total`` bounds the places of pieces of one length; a piece counts as frequent if it has more than
    its share of them, so at most ``FREQUENT`` pieces of each length do.
    """
    def pairs(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
        for word in batch.column(0).to_pylist():
            text = word + _END
            for size in range(SHORTEST, LONGEST + 1):
                for at in range(len(text) - size + 1):
                    yield text[at:at + size], 1
    rows = _count(words.select("word"), pairs, "gram").where(F.col("n") > max(FEW_WORDS, total // FREQUENT)).collect()
    return dict(map(tuple, rows))


def word_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str, int]]:
    """(places, gram, position) of every gram of a word; pieces outside the dictionary count no places."""
    text, out = word + _END, []
    for at in range(len(text) - SHORTEST + 1):
        size = SHORTEST
        while size < LONGEST and at + size < len(text) and text[at:at + size] in frequent:
            size += 1
        gram = text[at:at + size]
        out.append((frequent.get(gram, 0), gram, at))
    return out


def most_touched(grams: list[tuple[int, str, int]], length: int) -> int:
    """The most grams of a word that one inserted, deleted or replaced character can touch."""
    cover = [0] * (length + 2)
    for _, gram, at in grams:
        cover[at] += 1
        cover[at + len(gram)] -= 1
    most = now = 0
    for change in cover:
        now += change
        most = max(most, now)
    return most


def near_words(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """Pairs (``a``, ``b``) of ``words`` that differ by exactly one edit, each once, with ``n_a`` and ``n_b``.

    Lists are kept per gram, position and length. The longer word of a pair lists its grams where the
    shorter word has them: at the same position if the edit lies behind the gram, else one before.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(a, 5000) for b in batches for a in range(0, b.num_rows, 5000)):
            keys, owners, longer = [], [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                grams = word_grams(word, shared.value)
                for _, gram, at in sorted(grams)[:most_touched(grams, len(word)) + 1]:
                    keys.append(f"{len(word)}.{at}.{gram}")
                    if len(word) > MIN_LENGTH:
                        keys += f"{len(word) - 1}.{at}.{gram}", f"{len(word) - 1}.{at - 1}.{gram}"
                    longer += [False, True, True][:len(keys) - len(longer)]
                owners += [i] * (len(keys) - len(owners))
            rows = batch.take(pa.array(owners, pa.int64()))
            yield pa.record_batch({"key": pa.array(keys, pa.string()), "word": rows.column(0), "n": rows.column(1),
                                   "longer": pa.array(longer, pa.bool_())})

    listed = words.select("word", "n").mapInArrow(lists, "key string, word string, n long, longer boolean")
    a = listed.where("NOT longer").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = listed.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), "longer")
    return (a.join(b, "key").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def spelling_forms(words: DataFrame) -> DataFrame:
    """Group ``words`` (distinct ``word`` of 7 characters or more, ``n``) under their usual spelling.

    Returns ``word``, ``form`` (the most frequent word one edit away, the smaller of equals, if it is ten
    times as frequent, else null), ``root`` (the last form when forms are followed, or the word itself),
    ``n``, ``n_near`` (words one edit away) and ``form_n``. Without words there are no rows.
    """
    spark = words.sparkSession
    size = words.agg(F.coalesce(F.sum(F.length("word")), F.lit(0)).alias("places"), F.max("n").alias("most")).first()
    pairs = near_words(words, frequent_pieces(words, size.places))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("other_n")))).alias("p")).select("p.*")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    path = f"{shared_dir(spark)}/spelling-{uuid.uuid4().hex}"
    (words.join(near, "word", "left")
     .select("word", F.when(is_form, F.col("best.other")).alias("form"), "n",
             F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
             F.when(is_form, -F.col("best.less")).alias("form_n")).write.parquet(path))
    found = spark.read.parquet(path)
    # Every step to a form multiplies n by ten, so the largest n bounds the steps; each round doubles those taken.
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps, longest = 1, len(str(size.most or 1))
    while steps < longest:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        steps *= 2
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")


def spelling_variants(docs: DataFrame, least: int = 2) -> DataFrame:
    """Spelling forms of all words of 7 letters or more that the texts of ``docs`` hold ``least`` times together.

    Null and empty texts hold no words; other columns of ``docs`` take no part.
    """
    path = f"{shared_dir(docs.sparkSession)}/words-{uuid.uuid4().hex}"
    count_words(docs).where(F.col("n") >= least).write.parquet(path)
    return spelling_forms(docs.sparkSession.read.parquet(path))
