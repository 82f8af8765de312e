"""Exact near-duplicate join of documents on the Jaccard similarity of their word shingles.

The Jaccard distance (1 - similarity) is a metric, so distances to pivots bound distances between
documents. The join works on ever smaller regions of that space:

1. Documents without a shingle in common are at distance 1. Documents within the allowed distance
   must have a shingle in common among the rarest of each, so linking documents through these cuts the
   corpus into regions that no link crosses.
2. Inside a region, pivots create Voronoi cells. A document near a cell's border, within the window
   that the triangle inequality allows, is replicated to that cell. Cells are joined in the same
   way until they are small or divide no further, as with many copies of one text. There the most
   typical copy connects most others; each of the rest is compared only with documents whose size and
   rarest shared shingle allow a link.
3. A region too large for one task is first measured against blocks of pivots by all tasks at once.

Texts with equal shingle sets are joined once, through the smallest document id. No candidate is
dropped at any step: bounds only skip pairs that cannot link or are connected already.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.filters import only_documents, without_documents
from strata.llm.words import hash_words, scramble, shingle_sets
from strata.operators.components import connected_components
from strata.session import shared_dir

#: Shingles counted by one task, on average, and those of a block of documents.
COUNTED_ROWS = 2_000_000
#: Regions of up to so many different documents are joined inside one task.
REGION_ROWS = 20_000
#: A large region is measured against pivots with so many shingles together at a time.
PIVOT_SHINGLES = 4_000_000
#: Cells of up to so many documents are not divided again.
LEAF = 48


def _needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest shingles that a set of ``n`` shares with any set similar enough."""
    return -(-percent * n // 100)


def _rarest(n: np.ndarray, owner: np.ndarray, shingle: np.ndarray, level: np.ndarray,
            percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, shingle) of the part of each set, rare shingles first, of which similar sets share at least one.

    ``n`` holds the sizes of whole sets, the other arrays only shingles that some other set has too. The rest
    cannot be shared, so a set with too many of its own has no similar one and drops out here.
    """
    take = np.bincount(owner, minlength=len(n)) - _needed(n, percent) + 1
    use = take[owner] > 0
    owner, shingle, level = owner[use], shingle[use], level[use]
    order = np.lexsort((shingle, level, owner))
    owner = owner[order]
    first = np.arange(len(owner)) - np.searchsorted(owner, owner) < take[owner]
    return owner[first], shingle[order[first]]


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for words in hash_words(batch.column(1)):
            for i, shingles in shingle_sets(words, size):
                yield ids[i], shingles


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(v.view(np.int64) if v.dtype == np.uint64 else np.asarray(v, np.int64)) for v in columns.values()],
        names=list(columns))


def shingle_signatures(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a 128-bit signature (``set_a``, ``set_b``) of each shingle set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, int]] = []
        for doc, s in _sets(batches, size):
            a = int(np.sum(scramble(s + np.uint64(1)), dtype=np.uint64))
            b = int(np.sum(scramble(s ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
            rows.append((doc, len(s), a, b))
            if len(rows) == 10_000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        doc, n, a, b = zip(*rows)
        return _batch(doc_id=np.array(doc, np.int64), n_shingles=np.array(n, np.int64),
                      set_a=np.array(a, np.uint64), set_b=np.array(b, np.uint64))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long")


def _shared_shingles(docs: DataFrame, size: int, total: int) -> DataFrame:
    """Blocks of documents with those of their shingles that more than one set holds, and how frequent they are.

    All ``total`` shingles are counted. They travel as packed arrays, one per block and hash range, so a
    range is counted in one task however frequent its shingles are. ``owners`` are places in the block's
    ``ids``, ``levels`` are log2 of the number of sets. Ids and sizes of sets come with one range of the block.
    """
    bits = min(16, max(4, (total // COUNTED_ROWS).bit_length()))
    columns = "range long, block long, ids binary, sizes binary, owners binary, shingles binary, levels binary"

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        sets: list[np.ndarray] = []
        held = 0
        for doc, s in _sets(batches, size):
            ids.append(doc)
            sets.append(s)
            held += len(s)
            if held > COUNTED_ROWS or len(ids) == 1 << 16:
                yield block(number, ids, sets)
                number, ids, sets, held = number + 1, [], [], 0
        if ids:
            yield block(number, ids, sets)

    def block(number: int, ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        n = np.array([len(s) for s in sets], np.int64)
        s = np.concatenate(sets)
        place = (s >> np.uint64(64 - bits)).astype(np.uint16)
        order = np.argsort(place, kind="stable")
        cut = np.cumsum(np.bincount(place, minlength=1 << bits))[:-1]
        owners = np.split(np.repeat(np.arange(len(n)).astype(np.uint16), n)[order], cut)
        shingles = np.split((s >> np.uint64(32 - bits)).astype(np.uint32)[order], cut)
        lists = [None] * (1 << bits)
        lists[number % (1 << bits)] = (np.array(ids, np.int64).tobytes(), n.tobytes())
        return pa.record_batch({
            "range": pa.array(np.arange(1 << bits)), "block": pa.array(np.full(1 << bits, number)),
            "ids": pa.array([x and x[0] for x in lists], pa.binary()),
            "sizes": pa.array([x and x[1] for x in lists], pa.binary()),
            "owners": pa.array([x.tobytes() for x in owners], pa.binary()),
            "shingles": pa.array([x.tobytes() for x in shingles], pa.binary()),
            "levels": pa.nulls(1 << bits, pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()]
        # Sorted together with their places, equal shingles lie side by side.
        s = np.concatenate(parts).astype(np.uint64) << np.uint64(32)
        s += np.arange(len(s), dtype=np.uint64)
        s.sort()
        first = np.flatnonzero(np.diff(s >> np.uint64(32), prepend=np.uint64(1 << 32)))
        n = np.diff(first, append=len(s))
        levels = np.zeros(len(s), np.uint8)
        levels[(s & np.uint64(0xFFFFFFFF)).astype(np.int64)] = np.repeat(np.log2(n).astype(np.uint8), n)
        owners, shingles, kept = [], [], []
        for part, owner, level in zip(parts, table["owners"].to_pylist(),
                                      np.split(levels, np.cumsum([len(x) for x in parts])[:-1])):
            shared = level > 0
            owners.append(np.frombuffer(owner, np.uint16)[shared].tobytes())
            shingles.append(part[shared].tobytes())
            kept.append(level[shared].tobytes())
        return pa.table({"range": table["range"], "block": table["block"], "ids": table["ids"], "sizes": table["sizes"],
                         "owners": pa.array(owners, pa.binary()), "shingles": pa.array(shingles, pa.binary()),
                         "levels": pa.array(kept, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(pack, columns).groupBy("range").applyInArrow(count, columns)


def _rare_postings(docs: DataFrame, size: int, percent: int, total: int) -> DataFrame:
    """(shingle, doc_id) for the rarest shared shingles of each document, and links found on the way.

    Within a block of documents, a shingle is passed on once; the others that have it are linked to
    that document right away (``shingle`` null, ``other`` set). So a shingle that most documents
    hold leaves each task as one row per block.
    """
    def post(table: pa.Table) -> pa.Table:
        def joined(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(x for x in table[column].to_pylist() if x), kind)

        held = np.array([len(x) // 4 for x in table["shingles"].to_pylist()])
        shingle = (np.repeat(table["range"].to_numpy(), held) << 32) + joined("shingles", np.uint32)
        owner, shingle = _rarest(joined("sizes", np.int64), joined("owners", np.uint16).astype(np.int64), shingle,
                                 joined("levels", np.uint8), percent)
        doc = joined("ids", np.int64)[owner]
        shingle, first, which = np.unique(shingle, return_index=True, return_inverse=True)
        pairs = np.stack([doc, doc[first][which]])
        pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        n, m = len(shingle), pairs.shape[1]
        return pa.table({
            "shingle": pa.array(np.concatenate([shingle, np.zeros(m, np.int64)]), mask=np.arange(n + m) >= n),
            "doc_id": pa.array(np.concatenate([doc[first], pairs[0]])),
            "other": pa.array(np.concatenate([np.zeros(n, np.int64), pairs[1]]), mask=np.arange(n + m) < n)})

    return _shared_shingles(docs, size, total).groupBy("block").applyInArrow(post, "shingle long, doc_id long, other long")


def _meeting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of equal shingles in rows sorted by shingle; pass found links on."""
    last_shingle, last_doc = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        linked = np.asarray(batch.column(0).is_null())
        doc = batch.column(1).to_numpy()
        pairs = [np.stack([doc[linked], batch.column(2).fill_null(0).to_numpy()[linked]])]
        shingle, doc = batch.column(0).fill_null(0).to_numpy()[~linked], doc[~linked]
        if len(shingle):
            if last_shingle is not None and shingle[0] == last_shingle:
                pairs.append(np.array([[doc[0]], [last_doc]]))
            same = shingle[1:] == shingle[:-1]
            pairs.append(np.stack([doc[1:][same], doc[:-1][same]]))
            last_shingle, last_doc = shingle[-1], doc[-1]
        found = np.unique(np.concatenate(pairs, axis=1), axis=1)
        yield _batch(src=found[0], dst=found[1])


class _Region:
    """Shingle sets of one region with an index from shingle to documents, small sets first."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.n = np.array([len(s) for s in sets], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.n)])
        _, codes, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Rare shingles get small codes and come first in each set.
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        owner = np.repeat(np.arange(len(sets)), self.n)
        self.codes = np.sort(owner * len(count) + rank[codes]) % len(count)
        by_size = np.argsort(self.n, kind="stable")
        self.sizes = self.n[by_size]
        self.places = np.sort(self.codes * len(sets) + np.argsort(by_size)[owner])
        self.owners = by_size[self.places % len(sets)]
        self.lists = np.concatenate([[0], np.cumsum(np.sort(count))])
        # How much of a set is common in the region: the text that others were copied from has most.
        self.typical = np.add.reduceat(np.log(np.sort(count))[self.codes], self.starts[:-1]) / self.n
        self.label = np.arange(len(sets))

    def shared(self, pivot: int) -> np.ndarray:
        """Number of shingles that each document shares with the pivot."""
        codes = self.codes[self.starts[pivot]:self.starts[pivot + 1]]
        return np.bincount(self.owners[_ranges(self.lists[codes], self.lists[codes + 1])], minlength=len(self.n))

    def candidates(self, doc: int) -> np.ndarray:
        """Documents of other components that may be similar enough, by their sizes and the rarest shingle in common.

        If that is the document's shingle number ``i``, rare ones first, at most ``n - i`` are in common, which
        is enough only for sets up to a certain size.
        """
        codes = self.codes[self.starts[doc]:self.starts[doc + 1]]
        n = len(codes)
        largest = (100 + self.percent) * (n - np.arange(n)) // self.percent - n
        low = np.searchsorted(self.sizes, _needed(n, self.percent))
        high = np.maximum(low, np.searchsorted(self.sizes, largest, "right"))
        codes, high = codes[high > low], high[high > low]
        begin, end = np.searchsorted(self.places, [codes * len(self.n) + low, codes * len(self.n) + high])
        found = np.zeros(len(self.n), bool)
        found[self.owners[_ranges(begin, end)]] = True
        return np.flatnonzero(found & (self.label != self.label[doc]))

    def connect(self, doc: int, others: np.ndarray, common: np.ndarray) -> None:
        """Join the components of the document and of those that share enough shingles with it."""
        close = 100 * common >= self.percent * (self.n[others] + self.n[doc] - common)
        labels = np.unique(np.append(self.label[others[close]], self.label[doc]))
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]

    def measure(self, pivot: int) -> np.ndarray:
        """Distances to the pivot; documents close enough join its component."""
        common = self.shared(pivot)
        self.connect(pivot, np.arange(len(self.n)), common)
        return 1 - common / (self.n + self.n[pivot] - common)

    def link(self, doc: int) -> None:
        """Join the document's component with those of all documents close enough."""
        others = self.candidates(doc)
        if len(others):
            inside = np.zeros(len(self.lists), bool)
            inside[self.codes[self.starts[doc]:self.starts[doc + 1]]] = True
            held = inside[self.codes[_ranges(self.starts[others], self.starts[others + 1])]]
            common = np.add.reduceat(held, np.cumsum(self.n[others]) - self.n[others], dtype=np.int64)
            self.connect(doc, others, common)

    def join(self, docs: np.ndarray) -> None:
        """Find all links among ``docs`` that connect documents not connected yet."""
        reach = 1 - self.percent / 100 + 1e-9
        if len(docs) > LEAF:
            pivots = docs[np.linspace(0, len(docs) - 1, 8).astype(int)]
            distance = np.stack([self.measure(p)[docs] for p in pivots])
            nearest = distance.min(axis=0)
            # Documents at distance 1 from every pivot form a cell of their own, with all that may link to them.
            cells = [docs[nearest >= 1 - reach]]
            cells += [docs[(d <= nearest + 2 * reach) & (nearest < 1)] for d in distance]
            if max(map(len, cells)) <= 0.8 * len(docs) and sum(map(len, cells)) <= 1.5 * len(docs):
                for cell in cells:
                    self.join(cell)
                return
        # The most typical document connects most copies of a text; only those outside its component need a look.
        docs = docs[np.argsort(-self.typical[docs], kind="stable")]
        for doc in docs:
            if doc == docs[0] or self.label[doc] != self.label[docs[0]]:
                self.link(doc)


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places from each begin up to its end, one range after another."""
    length = end - begin
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


def _join_region(percent: int, size: int):
    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for doc, s in _sets(table.select(["doc_id", "text"]).to_batches(), size):
            ids.append(doc)
            sets.append(s)
        doc = np.array(ids, np.int64)
        order = np.argsort(doc)  # the first document of a component then has its smallest id
        region = _Region([sets[i] for i in order], percent)
        region.join(np.arange(len(doc)))
        doc = doc[order]
        _, first, which = np.unique(region.label, return_index=True, return_inverse=True)
        return pa.table({"doc_id": doc, "component_id": doc[first][which]})
    return run


def _join_large_regions(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of regions too large for one task: ``doc_id`` and ``component_id``.

    A block of pivots goes to all tasks, which measure every document of the region against it. A
    document that has been a pivot has all its links known. A region is finished when the documents
    that have not been pivots are connected; else more of them, outside the largest component,
    become pivots.
    """
    spark = members.sparkSession
    members = members.checkpoint()
    links = spark.createDataFrame([], "src long, dst long")
    labels = members.select("doc_id", "region", F.col("doc_id").alias("component_id"), F.lit(False).alias("pivot"))
    n_shingles = F.greatest(F.lit(1), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    while True:
        sizes = labels.where("NOT pivot").groupBy("region", "component_id").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.groupBy("region").agg(F.max(F.struct("n", "component_id")).alias("top"),
                                              F.count(F.lit(1)).alias("parts")).where("parts > 1")
        waiting = (labels.join(largest, "region")
                   .where(~F.col("pivot") & (F.col("component_id") != F.col("top.component_id"))).select("doc_id"))
        # The driver holds one block of pivots, never a whole region.
        block, held = [], 0
        for row in (members.join(waiting, "doc_id").select("doc_id", "region", "text", n_shingles.alias("n"))
                    .orderBy(F.xxhash64("doc_id")).limit(4096).toLocalIterator()):
            if block and held + row.n > PIVOT_SHINGLES:
                break
            block.append((row.doc_id, row.region, row.text))
            held += row.n
        if not block:
            return labels.select("doc_id", "component_id")
        pivots = spark.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            text = pa.record_batch({"doc_id": [p[0] for p in pivots.value], "text": [p[2] for p in pivots.value]})
            sets = [s for _, s in _sets([text], size)]
            ids, place = np.array([p[0] for p in pivots.value]), np.array([p[1] for p in pivots.value])
            n = np.array([len(s) for s in sets])
            shingle = np.concatenate(sets)
            order = np.argsort(shingle, kind="stable")
            shingle, owner = shingle[order], np.repeat(np.arange(len(sets)), n)[order]
            label = np.arange(len(sets))
            for batch in batches:
                regions, row, out = batch.column(2).to_pylist(), 0, []
                for doc, s in _sets([batch], size):
                    a, b = np.searchsorted(shingle, s, "left"), np.searchsorted(shingle, s, "right")
                    length = b - a
                    at = np.repeat(a - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
                    common = np.bincount(owner[at], minlength=len(n))
                    close = np.flatnonzero((100 * common >= percent * (n + len(s) - common)) & (place == regions[row]))
                    row += 1
                    # One link to each component of pivots that this task has not connected yet.
                    parts, first = np.unique(label[close], return_index=True)
                    out += [(doc, int(ids[close[i]])) for i in first]
                    if len(parts) > 1:
                        label[np.isin(label, parts)] = parts[0]
                if out:
                    src, dst = np.array(out, np.int64).T
                    yield _batch(src=src, dst=dst)

        found = members.select("doc_id", "text", "region").mapInArrow(run, "src long, dst long")
        links = links.unionByName(found).checkpoint()
        done = spark.createDataFrame([(p[0],) for p in block], "done long")
        components = connected_components(members.select(F.col("doc_id").alias("node")), links)
        labels = (
            labels.select("doc_id", "region", "pivot").join(components.withColumnRenamed("node", "doc_id"), "doc_id")
            .join(done, F.col("doc_id") == F.col("done"), "left")
            .select("doc_id", "region", F.col("component").alias("component_id"),
                    (F.col("pivot") | F.col("done").isNotNull()).alias("pivot")).checkpoint())


def near_duplicate_components(docs: DataFrame, percent: int = 75, size: int = 5,
                              region_rows: int = REGION_ROWS) -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    ``docs`` needs ``doc_id`` (unique) and ``text``. A document's set holds its distinct shingles of
    ``size`` words (A-Z lower-cased, words split at ASCII white space), or its whole text if that has
    fewer words. Two documents link when ``100 * |A and B| >= percent * |A or B|``. Returns one row per
    document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links. A
    null or blank text has no shingles and links with nothing. Shingles are compared by 64-bit hash.
    """
    folder = f"{shared_dir(docs.sparkSession)}/texts-{uuid.uuid4().hex}"
    texts = docs.select("doc_id", "text")
    signatures = shingle_signatures(texts, size).checkpoint()
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = signatures.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))

    # From here on, one text stands for all with its set, and texts without words are out.
    repeated = signatures.join(classes, F.col("doc_id") == F.col("first_id"), "left_anti").select("doc_id")
    without_documents(texts, repeated).write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)
    total = signatures.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    postings = _rare_postings(texts, size, percent, total)
    links = (postings.repartition(F.coalesce("shingle", "doc_id")).sortWithinPartitions("shingle")
             .mapInArrow(_meeting, "src long, dst long"))
    reachable = connected_components(None, links)
    members = reachable.select(F.col("node").alias("doc_id"), F.col("component").alias("region"))
    members = members.join(members.groupBy("region").agg(F.count(F.lit(1)).alias("n")), "region").checkpoint()

    small = (only_documents(texts, members.where(F.col("n") <= region_rows)).select("doc_id", "text", "region")
             .groupBy("region").applyInArrow(_join_region(percent, size), "doc_id long, component_id long"))
    large = members.where(F.col("n") > region_rows)
    if not large.isEmpty():
        small = small.unionByName(
            _join_large_regions(only_documents(texts, large).select("doc_id", "text", "region"), size, percent))
    joined = small.withColumnRenamed("doc_id", "first_id")
    of_class = classes.join(joined, "first_id", "left").select(
        *same_set, F.coalesce("component_id", "first_id").alias("component_id"))
    return signatures.join(of_class, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_component(docs: DataFrame) -> DataFrame:
    """The documents of ``docs``, all columns, keeping the smallest id of every near-duplicate group."""
    dropped = near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
