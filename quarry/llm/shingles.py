"""Similarity join of documents on word shingles.

A document is the set of its distinct five-word shingles. Two sets with a
Jaccard similarity of at least ``percent`` share one of their first elements in
any order of all shingles, so documents meet by the first quarter of their
set, in an order that has frequent shingles last. Signature trees then find the
pairs in each group of documents that can overlap enough, and these are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from .components import connected_components
from .grouped import map_groups
from .sigtree import bitmap, candidate_pairs
from .storage import stored

WIDTH = 5
# Bits of the filter that keeps sets without a candidate partner from being moved.
FILTER_BITS = 1 << 24
MEMBERS_AT_ONCE = 2048
# Documents among which a task looks for frequent shingles.
DOCS_AT_ONCE = 10_000
# Members of a large group that are compared with all others at first, on average.
HUBS = 16


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, raws in words.chunks(texts):
        yield from words.shingle_hashes(*words.word_hashes(raws), WIDTH)


def set_id(found: np.ndarray) -> int:
    """A hash of the whole set; equal sets are compared once."""
    return int((words.mix(found).sum(dtype=np.uint64) + np.uint64(len(found))).astype(np.int64))


def frequent_shingles(docs: DataFrame, share: float = 0.0003) -> np.ndarray:
    """Sorted shingles held by about ``share`` of all documents or more.

    They come last in the order of shingles. Each task passes on what is
    frequent in its own part, so at most the average set size divided by
    ``share`` of them are left. Results do not depend on them, only speed.
    """
    def frequent(sets: dict[int, np.ndarray], n_docs: int) -> pd.DataFrame:
        found, n = np.unique(np.concatenate([*sets.values(), np.zeros(0, dtype=np.uint64)]), return_counts=True)
        often = n >= max(3, share * n_docs)
        return pd.DataFrame({"shingle": found[often].astype(np.int64), "n": n[often]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets: dict[int, np.ndarray] = {}
        n_docs = 0
        for batch in batches:
            sets.update((set_id(s), s) for s in shingle_sets(batch["text"]) if len(s))
            n_docs += len(batch)
            if n_docs >= DOCS_AT_ONCE:
                yield frequent(sets, n_docs)
                sets, n_docs = {}, 0
        yield frequent(sets, n_docs)

    least = share * docs.count()
    found = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(np.array([r["shingle"] for r in found.select("shingle").collect()], dtype=np.int64).astype(np.uint64))


def leading(found: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The first elements of a set, one of which every similar set has among its own."""
    n = len(found) - -(-percent * len(found) // 100) + 1
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
        found = np.concatenate([found[~often], found[often]])
    return found[:n]


def groups_to_compare(docs: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """Groups of different sets that share a leading shingle, as ``group, set_id``; equal groups come once."""
    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            shingles, owners = [], []
            for found in shingle_sets(batch["text"]):
                if len(found) and (key := set_id(found)) not in seen:
                    seen.add(key)
                    shingles.append(leading(found, frequent, percent))
                    owners.append(np.full(len(shingles[-1]), key))
            if shingles:
                yield pd.DataFrame({"shingle": np.concatenate(shingles).astype(np.int64), "set_id": np.concatenate(owners)})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        shingle, owner = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                shingle, owner = np.concatenate([shingle, batch["shingle"]]), np.concatenate([owner, batch["set_id"]])
            end = len(shingle) if batch is None else int(np.searchsorted(shingle, shingle[-1]))  # the last group may go on
            if end:
                yield _distinct_groups(shingle[:end], owner[:end], seen)
                shingle, owner = shingle[end:], owner[end:]

    rows = docs.select("text").mapInPandas(lead, "shingle long, set_id long")
    return rows.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInPandas(meet, "`group` long, set_id long").distinct()


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from (b for b in batches if len(b))
    yield None


def _distinct_groups(shingle: np.ndarray, owner: np.ndarray, seen: set[int]) -> pd.DataFrame:
    new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])])
    shingle, owner = shingle[new], owner[new]
    starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
    sizes = np.diff(np.append(starts, len(shingle)))
    groups = np.add.reduceat(words.mix(owner.astype(np.uint64)), starts).astype(np.int64)
    _, first = np.unique(groups, return_index=True)
    wanted = np.zeros(len(starts), dtype=bool)
    wanted[[k for k in first[sizes[first] > 1].tolist() if groups[k] not in seen]] = True
    seen.update(groups[wanted].tolist())
    rows = np.repeat(wanted, sizes)
    return pd.DataFrame({"group": np.repeat(groups, sizes)[rows], "set_id": owner[rows]})


def _parts(groups: DataFrame) -> DataFrame:
    """Groups cut into parts of a bounded size, as ``group, part, parts, set_id``; a few members go to all parts of their group, to join them."""
    placed = groups.join(groups.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "group").withColumn("parts", F.ceil(F.col("n") / MEMBERS_AT_ONCE).cast("int"))
    everywhere = (F.col("parts") > 1) & (F.pmod(F.xxhash64("set_id", F.lit(1)), "n") < HUBS)
    part = F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_id"), "parts").cast("int")))
    return placed.select("group", F.explode(part).alias("part"), "parts", "set_id")


def _blocks(groups: DataFrame) -> DataFrame:
    """How groups with several components are cut into blocks, as ``group, hub, main, apart, joined, cost``.

    ``main`` is the largest component, of ``joined`` blocks; all other members
    are in ``apart`` blocks. ``cost`` is the number of rows of :func:`_dealt`.
    """
    sizes = groups.groupBy("group", "component").agg(F.count("*").alias("n"), F.min("set_id").alias("hub"))
    stats = sizes.groupBy("group").agg(F.sum("n").alias("n"), F.min("hub").alias("hub"), F.max(F.struct("n", "component")).alias("main")).where("n > main.n")
    blocks = lambda n: F.when(F.col("n") <= MEMBERS_AT_ONCE, 1).otherwise(F.ceil(2 * n / MEMBERS_AT_ONCE)).cast("int")
    cut = stats.select("group", "hub", "n", "main", blocks(F.col("n") - F.col("main.n")).alias("apart"), blocks(F.col("main.n")).alias("joined"))
    cost = (F.col("n") - F.col("main.n")) * (F.col("apart") + F.col("joined") - 1) + F.col("main.n") * F.col("apart")
    return cut.select("group", "hub", F.col("main.component").alias("main"), "apart", "joined", cost.alias("cost"))


def _dealt(groups: DataFrame) -> DataFrame:
    """Rows of groups with several components, as ``group, one, other, blocks, set_id, component``.

    Any two blocks of a group meet once, as ``one`` and ``other``, unless both
    belong to its largest component, which is joined already.
    """
    member = F.xxhash64("set_id")
    placed = groups.join(_blocks(groups), "group").withColumn("blocks", F.col("apart") + F.col("joined")).withColumn(
        "block", F.when(F.col("component") == F.col("main"), F.col("apart") + F.pmod(member, "joined")).otherwise(F.pmod(member, "apart")).cast("int"))
    met = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) & (F.least(k, "block") < F.col("apart")))
    return placed.withColumn("met", F.explode(met)).select("group", F.least("block", "met").alias("one"), F.greatest("block", "met").alias("other"), "blocks", "set_id", "component")


def _nearest(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each set of a group the nearest other that can be similar, as ``a, b, group, more``.

    Every set that can be similar to another is in some row. ``more`` is 1 if
    the group has further pairs of such sets, and 2 if it was compared in
    parts, so that any two of its members may be a pair; a row with equal ids
    says just that.
    """
    def compare(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        ids, more = rows["set_id"], 2 * int(rows["parts"][0] > 1)
        i, j = candidate_pairs(list(rows["bitmap"]), rows["size"], percent)
        if len(i):
            i, j = np.maximum(i, j), np.minimum(i, j)
            order = np.lexsort((-j, i))
            i, j = i[order], j[order]
            wanted = np.concatenate([[True], i[1:] != i[:-1]])
            alone, first = np.unique(j, return_index=True)  # sets that are nobody's nearest
            wanted[first[~np.isin(alone, np.concatenate([i[wanted], j[wanted]]))]] = True
            more = more or int(not wanted.all())
            i, j = i[wanted], j[wanted]
        elif more:
            i = j = np.zeros(1, dtype=np.int64)
        return np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j]), np.repeat(rows["group"][:1], len(i)), np.repeat(more, len(i))

    rows = _parts(groups).join(sets.select("set_id", "size", "lowest", "bitmap"), "set_id")
    return map_groups(rows, ["group", "part"], ["lowest", "set_id"], compare, "a long, b long, `group` long, more int")


def _whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, shingles`` of the sets in ``wanted``; a filter of fixed size keeps most others from being moved."""
    slot = F.pmod("set_id", F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for r in wanted.groupBy((slot / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits")).collect():
        bits[r["part"] * 4096 : (r["part"] + 1) * 4096] = np.frombuffer(r["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            out = []
            for found in shingle_sets(batch["text"]):
                key = set_id(found) if len(found) else None
                if key is not None and key not in seen and shared.value[key % FILTER_BITS >> 3] >> (key % 8) & 1:
                    seen.add(key)
                    out.append((key, found.tobytes()))
            yield pd.DataFrame(out, columns=["set_id", "shingles"])

    return docs.select("text").mapInPandas(find, "set_id long, shingles binary")


def _similar_pairs(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by an exact comparison."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("set_id"))

    def similar(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        a, b = (np.frombuffer(rows["shingles"][k], dtype=np.uint64) for k in (0, -1))  # sorted by set_id; copies may repeat
        both = np.sort(np.concatenate([a, b]))
        common = int((both[1:] == both[:-1]).sum())
        n = int(100 * common >= percent * (len(a) + len(b) - common))
        return rows["a"][:n], rows["b"][:n]

    return map_groups(ends.join(_whole_sets(docs, ends), "set_id"), ["a", "b"], ["set_id"], similar, "a long, b long")


def overlaps(sets: list[np.ndarray], at_once: int = 4096) -> np.ndarray:
    """How many elements each pair of sets has in common, by products of 0-1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, element, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(n > 1, np.cumsum(n > 1) - 1, -1)[element]  # elements of a single set have no part in it
    out = np.zeros((len(sets), len(sets)), dtype=np.int64)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    for first in range(0, int((n > 1).sum()), at_once):
        a, b = np.searchsorted(place, [first, first + at_once])
        table = np.zeros((len(sets), at_once), dtype=np.float32)
        table[owner[a:b], place[a:b] - first] = 1
        out += (table @ table.T).astype(np.int64)
    return out


def _families(groups: DataFrame, near: DataFrame) -> DataFrame:
    """Groups that links have not joined yet; those that overlap become one where fewer rows are moved that way.

    Returns ``group, set_id, component``.
    """
    with_component = lambda members: members.join(near, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = with_component(groups)
    apart = stored(placed.join(_blocks(placed).select("group", "hub", "cost"), "group"), "apart-groups")
    families = connected_components(apart.select(F.col("hub").alias("a"), F.col("set_id").alias("b")))
    merged = with_component(families.select(F.col("component").alias("group"), F.col("node").alias("set_id")))
    single = apart.select("group", "hub", "cost").distinct().join(families.select(F.col("node").alias("hub"), F.col("component").alias("family")), "hub")
    costs = single.groupBy("family").agg(F.sum("cost").alias("single")).join(_blocks(merged).select(F.col("group").alias("family"), "cost"), "family")
    costs = stored(costs.select("family", (F.col("cost") <= F.col("single")).alias("as_one")), "families")
    alone = single.join(costs.where("not as_one"), "family").select("group")
    return merged.join(costs.where("as_one").select(F.col("family").alias("group")), "group", "left_semi").unionByName(
        apart.select("group", "set_id", "component").join(alone, "group", "left_semi"))


def _able_to_link(dealt: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Rows of ``dealt`` whose set can be similar to one of another component in the same two blocks, by their bitmaps."""
    def able(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        i, j = candidate_pairs(list(rows["bitmap"]), rows["size"], percent)
        live = np.unique(np.concatenate([i, j])[np.tile(rows["component"][i] != rows["component"][j], 2)])
        return tuple(rows[c][live] for c in ("group", "one", "other", "set_id", "component"))

    wanted = described.join(dealt.select("set_id").distinct(), "set_id", "left_semi")
    bitmaps = wanted.groupBy("set_id").agg(*[F.first(c).alias(c) for c in ("size", "lowest", "bitmap")])
    return map_groups(dealt.join(bitmaps, "set_id"), ["group", "one", "other"], ["lowest", "set_id"], able, "`group` long, one int, other int, set_id long, component long")


def _links_between(docs: DataFrame, described: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each group, from whole sets: one for each two components that links join."""
    def join(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(rows["set_id"], return_index=True)  # copies may repeat
        component = rows["component"][first].copy()
        sets = [np.frombuffer(rows["shingles"][k], dtype=np.uint64) for k in first]
        i, j = candidate_pairs([bitmap(s) for s in sets], np.array([len(s) for s in sets]), percent)
        live = np.unique(np.concatenate([i, j])[np.tile(component[i] != component[j], 2)])
        if not len(live):
            return ids[:0], ids[:0]
        size, common = np.array([len(sets[k]) for k in live]), overlaps([sets[k] for k in live])
        x, y = np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1))
        out = []
        for a, b in zip(live[x].tolist(), live[y].tolist()):
            if component[a] != component[b]:
                component[component == component[a]] = component[b]
                out.append((ids[a], ids[b]))
        return tuple(np.array(out, dtype=np.int64).reshape(-1, 2).T)

    dealt = stored(_dealt(groups), "open-groups")
    small = dealt.where("blocks = 2").drop("blocks")
    able = stored(small.unionByName(_able_to_link(dealt.where("blocks > 2"), described, percent)), "able-to-link")
    return map_groups(able.join(_whole_sets(docs, able), "set_id"), ["group", "one", "other"], ["set_id"], join, "a long, b long").distinct()


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``. A text of fewer than five words is
    one shingle; a null text or one without words is linked with nothing.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``: the smallest
    ``doc_id`` reachable by links, itself included.

    Each set is first compared with its nearest candidate only, which joins
    most groups of copies; then the groups that are still apart are compared
    in full. Pairs of sets become rows only where one is the nearest of the other.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(set_id(s), len(s), int(s[0].astype(np.int64)), bitmap(s)) if len(s) else (None, 0, None, None) for s in shingle_sets(batch["text"])]
            key, size, lowest, bits = zip(*rows) if rows else ((), (), (), ())
            yield pd.DataFrame({"id": batch["id"], "set_id": pd.array(key, "Int64"), "size": size, "lowest": pd.array(lowest, "Int64"), "bitmap": bits})

    # Ids pass through Python as text: pandas would round large ones next to a null.
    described = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(describe, "id string, set_id long, size long, lowest long, bitmap binary")
    described = stored(described.withColumn("doc_id", F.col("id").cast("long")).drop("id"), "sets")
    sets = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.first("size").alias("size"), F.first("lowest").alias("lowest"), F.first("bitmap").alias("bitmap"))
    groups = stored(groups_to_compare(docs, frequent_shingles(docs), percent), "groups")
    nearest = stored(_nearest(groups, sets, percent), "nearest")
    links = _similar_pairs(docs, nearest.where("a != b").select("a", "b").distinct(), percent).checkpoint()
    near = connected_components(links).withColumnRenamed("node", "set_id")
    members = nearest.where("more = 1").select("group", F.explode(F.array("a", "b")).alias("set_id")).unionByName(
        groups.join(nearest.where("more = 2").select("group").distinct(), "group"))
    links = links.unionByName(_links_between(docs, described, _families(members.distinct(), near), percent))
    near = connected_components(links).withColumnRenamed("node", "set_id")
    labelled = sets.select("set_id", "first_doc").join(near, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labelled = labelled.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    return described.select("doc_id", "set_id", F.col("size").alias("n_shingles")).join(labelled, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
