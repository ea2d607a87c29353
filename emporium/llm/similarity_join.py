"""Exact Jaccard join of documents on their word shingles.

Three steps, none of which compares all pairs:

1. *Routing.* Every shingle set is cut into slices of the hash range, more
   slices than two similar sets can have differences, so similar sets agree on
   a whole slice. Documents that share a slice form candidate groups. The
   corpus' most frequent shingles are left out of the slices where enough
   others remain, so that a common passage alone brings no texts together.
   What slices link are not documents but classes of them that agree on their
   least shingles, which most copies do: a large group of copies would
   otherwise be linked again by each of its many common slices.
2. *T-occurrence search.* Inside a candidate group each document looks up its
   shingles' inverted lists. Similar documents occur in at least ``T`` of
   them. The short lists are merged; whoever occurs often enough there is
   looked up in the long lists by binary search (DivideSkip).
3. Links are gathered into components.

Documents with equal sets are searched once. A candidate group too large for
one task is searched as pairs of blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.folds import ship_package
from emporium.llm.batches import map_batches, ranges, sorted_groups
from emporium.llm.components import connected_components, roots_of_pairs
from emporium.llm.shingles import mix, shingle_sets
from emporium.session import fresh_folder

#: Shingles that one task's block of documents may hold.
BLOCK_SHINGLES = 2_000_000
#: A shingle is frequent when at least this share of documents has it; the most frequent ones are kept, up to a fixed number.
FREQUENT = 0.002
MOST_FREQUENT = 100_000


class SliceScheme:
    """Slices of shingle sets such that sets of Jaccard similarity >= percent/100 agree on one.

    Two such sets of sizes s and t differ in at most
    ``(100-percent) * (s+t) / (100+percent)`` shingles. Sizes are put into
    classes of ratio 1.25; a set is cut once for its own class and once for the
    next if a similar set can fall there. With more slices than possible
    differences, one slice stays untouched. Only slices of two shingles or more
    count at first, and ``frequent`` shingles are taken out, so that little
    besides similar texts shares a slice. Sets with too few such slices are cut
    once more as a whole, then with single shingles counted as slices, and at
    last give their smallest shingles, of which two similar sets share one. A
    pair is found by the first of these ways that suffices for either set.
    """

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent = percent
        self.frequent = np.append(np.sort(frequent), np.uint64(2**64 - 1))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[frequent >> np.uint64(44)] = True
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4))
        self.edges = np.array(edges, np.int64)  # class k: edges[k] <= size < edges[k+1]
        self.largest = self.edges[1:] - 1
        self.slices = 13 * 2 * (100 - percent) * self.largest // (10 * (100 + percent)) + 3

    def keys(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Keys of ``sets``, of which similar sets share one, and the index of each key's set."""
        sizes = np.array([len(s) for s in sets], np.int64)
        flat = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(sets)), sizes)
        own = np.searchsorted(self.edges, sizes, "right") - 1
        top = np.searchsorted(self.edges, sizes * 100 // self.percent, "right") - 1
        rare = self._rare(flat)
        keys, rows = [], []

        def add(found: np.ndarray, at: np.ndarray, salt: int) -> None:
            keys.append(mix(found + np.uint64(salt)))
            rows.append(at)

        for step in range(int((top - own).max(initial=0)) + 1):
            classes = own + step
            left = (sizes > 0) & (classes <= top)
            differences = (100 - self.percent) * (sizes + self.largest[classes]) // (100 + self.percent)
            for salt, kept, fewest in ((1, rare, 2), (2, True, 2), (3, True, 1)):
                chosen = left[owner] & kept
                found, at = self._cut(flat[chosen], owner[chosen], classes, fewest)
                add(found, at, salt)
                left &= np.bincount(at, minlength=len(sets)) <= differences
                if not left.any():
                    break
            least = np.flatnonzero(left)
            taken = sizes[least] - -(-sizes[least] * self.percent // 100) + 1
            if len(least):
                single = np.concatenate([sets[i][:k] for i, k in zip(least, taken)])
                add(mix(single) + np.repeat(classes[least], taken).astype(np.uint64), np.repeat(least, taken), 4)
        return np.concatenate(keys), np.concatenate(rows)

    def classes(self, sets: list[np.ndarray]) -> np.ndarray:
        """A hash of the two least shingles of every set, frequent ones left out unless they make up half of it."""
        found = np.zeros(len(sets), np.uint64)
        for i, s in enumerate(sets):
            rare = s[self._rare(s)]
            least = (rare if 2 * len(rare) > len(s) else s)[:2]
            found[i] = np.add.reduce(mix(least))
        return mix(found)

    def _rare(self, shingles: np.ndarray) -> np.ndarray:
        rare = np.ones(len(shingles), bool)
        maybe = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        rare[maybe] = self.frequent[np.searchsorted(self.frequent, shingles[maybe])] != shingles[maybe]
        return rare

    def _cut(self, flat: np.ndarray, owner: np.ndarray, classes: np.ndarray, fewest: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every slice with at least ``fewest`` shingles, and its set."""
        if not len(flat):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        part = ((flat >> np.uint64(32)) * self.slices[classes].astype(np.uint64)[owner]) >> np.uint64(32)
        first = np.empty(len(flat), bool)
        first[0] = True
        first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(first)
        at = owner[starts]
        found = np.add.reduceat(mix(flat), starts) + part[starts] * np.uint64(0xD6E8FEB86659FD93)
        enough = np.diff(np.append(starts, len(flat))) >= fewest
        return (mix(found) + classes[at].astype(np.uint64))[enough], at[enough]


def _frequent(size: int):
    """Rows ``(shingle, n)``: shingles that many documents of one batch have."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                least = max(10, int(batch.num_rows * FREQUENT))
                sets = list(shingle_sets(batch.column("text"), size))
                cells = np.zeros(1 << 22, np.int32)
                for s in sets:
                    cells[s >> np.uint64(42)] += 1  # once per set, so at least as often as any of the cell's shingles
                found = [s[cells[s >> np.uint64(42)] >= least] for s in sets]
                shingles, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    return task


def _marks(size: int):
    """Per document: the size of its shingle set and a 128-bit fingerprint of it."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                n, f, g = [], [], []
                for s in shingle_sets(batch.column("text"), size):
                    n.append(len(s))
                    f.append(int(np.add.reduce(s)))
                    g.append(int(np.add.reduce(mix(s))))
                as_long = lambda x: np.array(x, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(as_long(f)), pa.array(as_long(g))], ["doc_id", "n_shingles", "f", "g"])

    return task


def _classes(size: int, scheme: SliceScheme):
    """Rows ``(doc_id, class)`` of all documents with shingles."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                sets = list(shingle_sets(batch.column("text"), size))
                some = np.array([len(s) > 0 for s in sets], bool)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scheme.classes(sets).view(np.int64))], ["doc_id", "class"]).filter(pa.array(some))

    return task


def _slices(size: int, scheme: SliceScheme):
    """Rows ``(key, class)``; documents of classes that share a key may be similar.

    Classes of one batch that share keys are tied together by a few rows of
    their own, and only one of them carries the shared key on. A key of the
    ``doc_id`` ties the texts of a repeated id.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                keys, of = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
                for i in range(0, batch.num_rows, 1000):
                    sets = list(shingle_sets(batch.column("text").slice(i, 1000), size))
                    classes = scheme.classes(sets)
                    found, rows = scheme.keys(sets)
                    some = np.array([len(s) > 0 for s in sets], bool)
                    ids = batch.column("doc_id").slice(i, 1000).to_numpy()[some].astype(np.uint64)
                    keys += [found, mix(ids ^ np.uint64(0x5A5A5A5AA5A5A5A5))]
                    of += [classes[rows], classes[some]]
                keys = np.concatenate(keys)
                classes, rows = np.unique(np.concatenate(of), return_inverse=True)
                order = np.argsort(keys, kind="stable")
                keys, rows = keys[order], rows[order]
                again = np.zeros(len(keys), bool)
                again[1:] = keys[1:] == keys[:-1]
                at = np.flatnonzero(again)
                roots = roots_of_pairs(len(classes), rows[at - 1], rows[at])
                tied = np.flatnonzero(roots != np.arange(len(classes)))
                own = mix(classes[tied] ^ np.uint64(0xA5A5A5A55A5A5A5A))
                keys = np.concatenate([keys[~again], own, own])
                ends = np.concatenate([classes[roots[rows[~again]]], classes[tied], classes[roots[tied]]])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ends.view(np.int64))], ["key", "class"])

    return task


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between classes that share a key, from one partition of keys."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    keys = np.concatenate([b.column("key").to_numpy() for b in held])
    ends = np.concatenate([b.column("class").to_numpy() for b in held])
    order = np.argsort(keys, kind="stable")
    keys, ends = keys[order], ends[order]
    at = np.flatnonzero((keys[1:] == keys[:-1]) & (ends[1:] != ends[:-1]))
    nodes, pairs = np.unique(np.concatenate([ends[at], ends[at + 1]]), return_inverse=True)
    roots = roots_of_pairs(len(nodes), pairs[: len(at)], pairs[len(at) :])
    apart = roots != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(nodes[roots[apart]])], ["a", "b"])


def search_links(sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> np.ndarray:
    """Component root of each set, linking sets of Jaccard similarity >= percent/100 by T-occurrence search.

    ``queries`` marks the sets that look for partners among the others; by
    default all sets look among those before them. Partners already known to
    be connected are not looked up again.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")  # inverted lists: equal shingles stand together, owners ascending
    docs = owner[order]
    ranked = flat[order]
    new = np.empty(len(flat), bool)
    new[0] = True
    new[1:] = ranked[1:] != ranked[:-1]
    start = np.append(np.flatnonzero(new), len(flat))
    lists = np.empty(len(flat), np.int64)
    lists[order] = np.cumsum(new) - 1
    length = np.diff(start)
    postings = (np.cumsum(new) - 1) * n + docs  # ascending: one binary search finds a document in a list
    first = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(n)
    everyone = np.arange(n)
    for q in everyone if queries is None else np.flatnonzero(queries):
        size = sizes[q]
        if not size:
            continue
        own = lists[first[q] : first[q + 1]]
        own = own[np.argsort(length[own], kind="stable")]
        need = -(-size * percent // 100)
        allowed = (root != root[q]) & (sizes * 100 >= size * percent) & (size * 100 >= sizes * percent)
        allowed &= everyone < q if queries is None else ~queries
        if not allowed.any():
            continue
        n_long = int(need) - 1 - int(need) // 16
        short, long = own[: size - n_long], own[size - n_long :]
        count = _merged(docs, start, short, n)
        found = np.flatnonzero(allowed & (count >= need - n_long))
        if not len(found):
            continue
        if len(found) * len(long) * 50 < int(length[long].sum()):
            wanted = (long[:, None] * n + found).ravel()
            at = np.searchsorted(postings, wanted)
            at[at == len(postings)] = 0
            overlap = count[found] + (postings[at] == wanted).reshape(len(long), -1).sum(0)
        else:  # so many documents are left that merging the long lists costs less than looking each one up
            overlap = count[found] + _merged(docs, start, long, n)[found]
        union = size + sizes[found] - overlap
        linked = root[found[overlap * 100 >= union * percent]]
        if len(linked):
            least = min(int(linked.min()), int(root[q]))
            joined = np.zeros(n, bool)
            joined[linked] = True
            joined[root[q]] = True
            root[joined[root]] = least
    return root


def _merged(docs: np.ndarray, start: np.ndarray, lists: np.ndarray, n: int) -> np.ndarray:
    """In how many of ``lists`` each document occurs."""
    return np.bincount(docs[ranges(start[lists], start[lists + 1] - start[lists])], minlength=n)


def _search(size: int, percent: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for group in sorted_groups(batches, ["candidates", "i", "j"]):
                docs = group.column("doc_id").to_numpy()
                i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
                sets = list(shingle_sets(group.column("text"), size))
                roots = search_links(sets, percent, None if i == j else group.column("block").to_numpy() == j)
                apart = roots != np.arange(len(docs))
                yield pa.RecordBatch.from_arrays([pa.array(docs[apart]), pa.array(docs[roots[apart]])], ["a", "b"])

    return task


def _routed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of documents whose classes are linked by slices: ``doc_id``, ``candidates``."""
    often = map_batches(texts, _frequent(words), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = often.where(F.col("n") >= FREQUENT * texts.count()).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toPandas()
    scheme = SliceScheme(percent, often["shingle"].to_numpy(np.int64).view(np.uint64))
    keys = map_batches(texts, _slices(words, scheme), "key long, class long")
    linked = connected_components(map_batches(keys.repartition("key"), _shared, "a long, b long")).toDF("class", "component")
    classes = map_batches(texts, _classes(words, scheme), "doc_id long, class long")
    return classes.join(linked, "class", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "class")).alias("candidates"))


def _candidate_groups(texts: DataFrame, marks: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Groups of documents outside which no document has a similar one: ``doc_id``, ``candidates``.

    Texts of groups that exceed one task's block are routed again among
    themselves: what is frequent there, but wasn't in the whole corpus, is then
    left out as well. This ends when it no longer makes the groups smaller.
    """
    sizes = marks.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    done, before = None, None
    for step in itertools.count():
        _routed(texts, words, percent).join(sizes, "doc_id").write.parquet(f"{folder}/groups-{step}")
        groups = texts.sparkSession.read.parquet(f"{folder}/groups-{step}")
        large = groups.groupBy("candidates").agg(F.sum("n").alias("size")).where(F.col("size") > BLOCK_SHINGLES)
        left = large.agg(F.sum("size")).first()[0] or 0
        if not left or before is not None and left > 0.8 * before:
            break
        small = groups.join(large, "candidates", "left_anti").select("doc_id", "candidates")
        done = small if done is None else done.union(small)
        before = left
        texts.join(groups.join(large, "candidates").select("doc_id"), "doc_id").write.parquet(f"{folder}/texts-{step}")
        texts = texts.sparkSession.read.parquet(f"{folder}/texts-{step}")
    groups = groups.select("doc_id", "candidates")
    return groups if done is None else done.union(groups)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent``/100; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Null and blank texts have no
    shingles and stay alone; rows without a ``doc_id`` get a null component.
    Where a ``doc_id`` repeats with different texts, its rows may get the
    component of any of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = fresh_folder(spark, "similar_documents")
    map_batches(texts, _marks(words), "doc_id long, n_shingles long, f long, g long").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")

    known = texts.where("doc_id is not null")
    groups = _candidate_groups(known, marks, words, percent, folder)

    # Documents of equal sets are one class, searched once.
    classes = marks.where("n_shingles > 0 and doc_id is not null").groupBy("f", "g").agg(F.min("doc_id").alias("class_id"), F.max("n_shingles").alias("n"))
    members = groups.withColumnRenamed("doc_id", "class_id").join(classes.select("class_id", "n"), "class_id")
    blocks = members.groupBy("candidates").agg(F.count("*").alias("size"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")).where("size > 1")
    wanted = (
        members.join(blocks, "candidates")
        .select("class_id", "candidates", "blocks", F.pmod(F.xxhash64("class_id"), "blocks").cast("int").alias("block"))
        .select(F.col("class_id").alias("doc_id"), "candidates", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", "candidates", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    grouped = known.join(wanted, "doc_id").repartition("candidates", "i", "j").sortWithinPartitions("candidates", "i", "j", "doc_id")
    links = map_batches(grouped, _search(words, percent), "a long, b long")
    parts = connected_components(links)

    labels = classes.join(parts.withColumnRenamed("node", "class_id"), "class_id", "left").select("f", "g", F.coalesce("component", "class_id").alias("label"))
    return marks.join(labels, ["f", "g"], "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")).otherwise(F.col("label")).alias("component_id"))
