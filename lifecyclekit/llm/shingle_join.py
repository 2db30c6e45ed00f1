"""Join of documents whose sets of word shingles are similar, and the groups that the links form.

Two documents link when the Jaccard similarity of their sets reaches a
threshold. No link between different sets is lost:

1. Documents with equal sets are taken together.
2. Two linked sets must share one of the first few shingles of each, in any
   common order. Shingles that very many documents have come last in it.
   Documents that share such a shingle form a group, without those whose sets
   are too small or too large to link to any other.
3. Each document is first searched together with the smallest id of its groups
   and a few more of the same group. That connects most near copies, however
   many there are of a text, and sends each text about once.
4. Groups that are still in several parts are searched in full, in blocks of
   bounded size. Two blocks of what is already connected never meet.
5. Before any text is sent, counts of each document's shingles by the first bits
   of their hashes show which documents of a block can't have enough in common.
   The longer a document, the more counts it has, or they would all be alike.
6. In each block the shingles' inverted lists are searched for documents that
   occur often enough. The short lists are merged; the longest, which can't
   decide alone, are only probed by binary search for the documents found.
7. The links of all blocks are joined to components by alternating stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecyclekit.llm.members import Members
from lifecyclekit.llm.text_arrays import PLAIN_WORDS, mixed, shingle_hashes, slices, text_bytes, word_hashes
from lifecyclekit.sources.storage import new_folder, passing_tables, shared_dir, store_in_shared_dir, store_table

FREQUENT_SHARE = 0.0001
BLOCK_ROWS = 250
LEAST_COUNT_BITS = 7


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of every text.

    A text with fewer than ``size`` words has all its words as one shingle,
    one without words has none.
    """
    hashes, owners = word_hashes(*text_bytes(texts), PLAIN_WORDS)
    shingles, of = shingle_hashes(hashes, owners, size)
    rows = np.arange(len(texts) + 1)
    cuts, words = np.searchsorted(of, rows), np.searchsorted(owners, rows)
    found = []
    for a, b, first, last in zip(cuts, cuts[1:], words, words[1:]):
        if a == b and last > first:
            found.append(shingle_hashes(hashes[first:last], owners[first:last], last - first)[0])
        else:
            own = np.sort(shingles[a:b])
            found.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return found


def overlap_needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size has in common with any other it links to."""
    return (size * percent + 99) // 100


def begin_counts(own: np.ndarray) -> np.ndarray:
    """How many shingles of a sorted set begin with each value of their first bits, up to 255.

    There are at least 2 ** ``LEAST_COUNT_BITS`` counts, and enough to keep their mean below 4.
    """
    bits = max(LEAST_COUNT_BITS, len(own).bit_length() - 2)
    begins = np.searchsorted(own, np.arange(1 << bits, dtype="u8") << np.uint64(64 - bits))
    return np.minimum(np.diff(begins, append=len(own)), 255).astype("u1")


def read_sets(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``doc_id, n_shingles, set_hash, counts, first_shingles`` of every document; ``counts`` are its ``begin_counts``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                hashes, counts, firsts = [], [], []
                for own in sets:
                    hashes.append(np.array([mixed(own).sum(dtype="u8"), mixed(own * np.uint64(3)).sum(dtype="u8")]).tobytes())
                    counts.append(begin_counts(own).tobytes())
                    common = frequent[np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)] == own if len(
                        frequent) else np.zeros(len(own), "?")
                    firsts.append(np.concatenate([own[~common], own[common]])[:len(own) - overlap_needed(len(own), percent) + 1])
                bounds = np.cumsum([0, *map(len, firsts)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(hashes, pa.binary()),
                     pa.array(counts, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(firsts).view("i8")))],
                    ["doc_id", "n_shingles", "set_hash", "counts", "first_shingles"])

    return docs.mapInArrow(read, "doc_id long, n_shingles long, set_hash binary, counts binary, first_shingles array<long>")


def frequent_shingles(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    """Shingles that are among the first of many documents when hashes alone set the order, sorted.

    At most mean set size / ``FREQUENT_SHARE`` of them exist. They only set
    the order of shingles, so the result does not depend on which are found.
    """
    least = max(10, docs.count() * FREQUENT_SHARE)
    found = (
        read_sets(docs, size, percent, np.empty(0, "u8")).select(F.explode("first_shingles").alias("shingle"))
        .groupBy("shingle").count().where(F.col("count") >= least).select("shingle")
    )
    return np.sort(found.toArrow().column("shingle").to_numpy().view("u8"))


def groups_of(postings: DataFrame, percent: int) -> DataFrame:
    """``head, doc_id``: the documents that share a shingle, under the smallest id among them.

    ``postings`` are ``shingle, n_shingles, doc_id``. Groups with the same head
    become one, so that near copies, which share many shingles, are one group.
    """
    def collect(shingles: np.ndarray, sizes: np.ndarray, docs: np.ndarray, seen: set) -> Iterator[tuple[int, np.ndarray]]:
        far = sizes[:-1] < overlap_needed(sizes[1:], percent)  # sizes ascend, so nobody links across such a gap
        starts = np.flatnonzero(np.append(True, (shingles[1:] != shingles[:-1]) | far))
        counts = np.diff(starts, append=len(shingles))
        names = np.add.reduceat(mixed(docs.view("u8") + np.uint64(1)), starts)
        for i in np.flatnonzero(counts > 1):
            name = int(names[i])
            if name not in seen:
                seen.add(name)
                own = docs[starts[i]:starts[i] + counts[i]]
                yield int(own.min()), own

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        waiting: list[tuple] = []

        def rows(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(c) for c in zip(*parts)]
            found = list(collect(*columns, seen)) if len(columns[0]) else []
            if found:
                names = np.repeat(np.array([n for n, _ in found], "i8"), [len(d) for _, d in found])
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.concatenate([d for _, d in found]))],
                                                 ["head", "doc_id"])

        for batch in batches:
            now = [batch.column(c).to_numpy() for c in ("shingle", "n_shingles", "doc_id")]
            if not batch.num_rows:
                continue
            last = int(np.searchsorted(now[0], now[0][-1]))  # the last shingle may go on in the next batch
            if last or waiting and waiting[-1][0][-1] != now[0][0]:
                yield from rows([*waiting, tuple(c[:last] for c in now)])
                waiting = []
            waiting.append(tuple(c[last:] for c in now))
        if waiting:
            yield from rows(waiting)

    return postings.repartition("shingle").sortWithinPartitions("shingle", "n_shingles", "doc_id").mapInArrow(
        gather, "head long, doc_id long").distinct()


def first_blocks(groups: DataFrame) -> DataFrame:
    """``block, doc_id, head, members``: each document with the smallest head of its groups.

    Where ``members`` documents are too many for one block, each of the blocks has the head.
    """
    nearest = groups.where("doc_id != head").groupBy("doc_id").agg(F.min("head").alias("head"))
    heads = nearest.groupBy("head").agg(F.count("doc_id").alias("members")).withColumn(
        "parts", F.ceil(F.col("members") / BLOCK_ROWS))
    spread = nearest.join(heads, "head").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    each = heads.withColumn("doc_id", F.col("head")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return spread.unionByName(each).select(F.xxhash64("head", "part").alias("block"), "doc_id", "head", "members")


def open_blocks(groups: DataFrame, first: DataFrame, components: DataFrame) -> DataFrame:
    """``block, doc_id, component``: the groups that are not connected yet, for a full search.

    The documents outside a group's largest component are dealt into parts,
    and so are those inside. Every part outside meets all other parts.
    """
    named = groups.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    searched = first.where(f"doc_id = head and members <= {BLOCK_ROWS}").select("head", "members")
    part = BLOCK_ROWS // 2
    wanted = (
        named.groupBy("head", "component").count().groupBy("head")
        .agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("all"))
        .where("all > main.count").join(searched, "head", "left").where("members is null or members + 1 < all")
        .select("head", F.col("main.component").alias("main"), F.ceil(F.col("main.count") / part).alias("inside"),
                F.ceil((F.col("all") - F.col("main.count")) / part).alias("outside"))
    )
    out = F.col("component") != F.col("main")
    placed = named.join(wanted, "head").withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.when(out, F.col("outside")).otherwise(F.col("inside"))) + 1)
    outside, inside = F.sequence(F.lit(1), "outside"), F.sequence(F.lit(1), "inside")
    blocks = F.when(out, F.concat(
        F.transform(inside, lambda i: F.xxhash64("head", "own", -i)),
        F.transform(F.filter(outside, lambda i: i != F.col("own")),
                    lambda i: F.xxhash64("head", F.least("own", i), F.greatest("own", i))),
    )).otherwise(F.transform(outside, lambda i: F.xxhash64("head", i, -F.col("own"))))
    return placed.select(F.explode(blocks).alias("block"), "doc_id", "component")


def link_block(sets: list[np.ndarray], percent: int, group: np.ndarray, every: bool = False) -> list[tuple[int, int]]:
    """Links that connect all sets of a block that any links connect, or ``every`` link between the groups.

    Sets with the same ``group`` are connected already. For each set, from small to large, the sets before it are searched for
    those that occur in enough of its shingles' inverted lists.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bounds = np.append(0, np.cumsum(sizes))
    shingles = np.concatenate(sets)
    by_shingle = np.argsort(shingles, kind="stable")
    ordered = shingles[by_shingle]
    lists = np.repeat(np.arange(len(sets)), sizes)[by_shingle]
    new = np.append(True, ordered[1:] != ordered[:-1])
    list_start = np.flatnonzero(new)[np.cumsum(new) - 1]
    start, before = np.empty_like(list_start), np.empty_like(list_start)
    start[by_shingle] = list_start
    before[by_shingle] = np.arange(len(lists)) - list_start  # sets before this one in the shingle's list
    group, links = group[order], []
    for x in range(1, len(sets)):
        own, needed = slice(bounds[x], bounds[x + 1]), int(overlap_needed(sizes[x], percent))
        lengths = before[own]
        used = np.flatnonzero(lengths)
        if len(used) < needed or not needed:
            continue
        used = used[np.argsort(lengths[used], kind="stable")]
        aside = min(needed - 1, int(needed / (0.01 * np.log2(lengths[used[-1]] + 1) + 1)))
        short, long = used[:len(used) - aside], used[len(used) - aside:]
        counts, first = lengths[short], start[own][short]
        merged = lists[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        seen = np.bincount(merged, minlength=x)
        found = np.flatnonzero((seen >= needed - aside) & (sizes[:x] >= needed) & (group[:x] != group[x]))
        found = found[np.argsort(-seen[found], kind="stable")]
        probes = np.sort(sets[x][long])
        while len(found):
            y = found[0]
            at = np.minimum(np.searchsorted(sets[y], probes), sizes[y] - 1)
            shared = int(seen[y] + (sets[y][at] == probes).sum())
            if 100 * shared >= percent * (sizes[x] + sizes[y] - shared):
                links.append((order[x], order[y]))
                if not every:
                    group[group == group[y]] = group[x]
                    found = found[group[found] != group[x]]
                    continue
            found = found[1:]
    return links


def may_link(sizes: np.ndarray, counts: list[np.ndarray], component: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set could link to one of another component.

    Two sets have no more in common than the smaller of their ``begin_counts``,
    for each begin of a shingle, plus what neither count has room for. Where one
    set has more counts than the other, they are added up to as many.
    """
    beyond = sizes - np.array([c.sum(dtype="i8") for c in counts])
    lengths = np.array([len(c) for c in counts])
    found = np.zeros(len(sizes), "?")
    for length in np.unique(lengths):
        # Those with more counts come last, so that each pair is compared once, by the fewer counts of the two.
        at = np.flatnonzero(lengths >= length)
        at = at[np.argsort(lengths[at], kind="stable")]
        at = at[percent * sizes[at] <= 100 * sizes[lengths == length].max()]  # others are too large for any link
        own = np.array([counts[i].reshape(length, -1).sum(axis=1, dtype="u4") for i in at])
        for k in range(int((lengths == length).sum())):
            i, others = at[k], at[k + 1:]
            most = np.minimum(own[k], own[k + 1:]).sum(axis=1, dtype="i8") + np.minimum(beyond[i], beyond[others])
            hits = (100 * most >= percent * (sizes[i] + sizes[others] - most)) & (component[i] != component[others])
            found[i] |= hits.any()
            found[others] |= hits
    return found


def find_links(rows: DataFrame, classes: DataFrame, blocks: DataFrame, size: int, percent: int,
               every: bool = False) -> DataFrame:
    """``a, b`` with a > b: links between components within each of ``blocks`` (``block, doc_id, component``).

    As many as connect the components, or ``every`` one.
    """
    def choose(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c, "u1") for c in table.column("counts").to_pylist()]
        found = may_link(table.column("n_shingles").to_numpy(), counts, table.column("component").to_numpy(), percent)
        return table.select(["block", "doc_id", "component"]).filter(pa.array(found))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [s for batch in table.to_batches() for part in slices(batch, "text")
                for s in shingle_sets(part.column("text"), size)]
        links = np.array(link_block(sets, percent, table.column("component").to_numpy(), every), "i8").reshape(-1, 2)
        pairs = np.sort(ids[links], axis=1)
        return pa.table({"a": pairs[:, 1], "b": pairs[:, 0]})

    counted = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "counts")
    chosen = store_in_shared_dir(blocks.join(counted, "doc_id").select(
        "block", "doc_id", "component", "n_shingles", "counts").groupBy("block").applyInArrow(
        choose, "block long, doc_id long, component long"), "candidates")
    # Most documents are in no block, and their texts stay where they are.
    wanted = Members(chosen, "doc_id").among(rows, "doc_id")
    return wanted.join(chosen, "doc_id").select("block", "doc_id", "component", "text").groupBy("block").applyInArrow(
        search, "a long, b long").where("a > b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """``doc_id, component``: the smallest id that links lead to, for every document with a link.

    Each round hangs the neighbours of a document on the smallest of them,
    first the larger ones, then the smaller ones, until nothing changes.
    """
    links, state = store_in_shared_dir(links, "links"), None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = store_in_shared_dir(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = store_in_shared_dir(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")


def sets_and_groups(rows: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The shingle set of every row, the different sets by their smallest id, and the groups in which any two link."""
    sets = store_in_shared_dir(read_sets(rows, size, percent, frequent_shingles(rows, size, percent)), "shingle-sets")
    classes = store_in_shared_dir(
        sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("counts").alias("counts"), F.first("first_shingles").alias("first_shingles")), "equal-sets")
    postings = classes.select(F.explode("first_shingles").alias("shingle"), "n_shingles", F.col("first_id").alias("doc_id"))
    return sets, classes, store_in_shared_dir(groups_of(postings, percent), "groups")


def find_similar_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                       percent: int = 80) -> DataFrame:
    """``a, b`` with a > b: every link between documents with different shingle sets.

    Documents link as in ``find_components``. Those with equal sets stand
    under the smallest id among them. The links of a group can be as many as
    the square of its documents, and so can the work.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    _, classes, groups = sets_and_groups(rows, size, percent)
    apart = docs.sparkSession.createDataFrame([], "doc_id long, component long")
    blocks = open_blocks(groups, first_blocks(groups).limit(0), apart)
    return find_links(rows, classes, blocks, size, percent, every=True)


def find_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents link when 100 * common shingles >= ``percent`` * all shingles of
    both; ``component_id`` is the smallest id that links lead to. Words end at
    white space, A-Z and a-z are alike. A missing text, or one without words,
    has no shingles and no links. Ids are whole numbers; a row without one has
    the component of rows with the same shingles, or null if there are none.
    Repeated ids should not have different texts. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets, classes, groups = sets_and_groups(rows, size, percent)
    first = store_in_shared_dir(first_blocks(groups), "first-blocks")
    near = connect(find_links(rows, classes, first.withColumn("component", F.col("doc_id")), size, percent))
    others = find_links(rows, classes, open_blocks(groups, first, near), size, percent)
    components = connect(others.unionByName(near.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))))
    named = classes.select("set_hash", "first_id").join(
        components.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "set_hash", F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; all columns kept."""
    spark = docs.sparkSession
    with passing_tables(spark):
        dropped = find_components(docs, doc_id, text, size, percent).where("doc_id != component_id").select(
            F.col("doc_id").alias("_dropped_id"))
        dropped = store_table(dropped, new_folder(shared_dir(spark), "near-copies"))
    named = Members(dropped, "_dropped_id")
    return named.without(docs, doc_id).unionByName(
        named.among(docs, doc_id).join(dropped.hint("merge"), F.col(doc_id) == F.col("_dropped_id"), "left_anti"))
