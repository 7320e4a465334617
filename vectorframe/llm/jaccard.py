"""Links between documents whose sets of word n-grams are similar.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  If all sets are put in one global order of tokens, two similar sets must
share a token among their first few (the prefix), whatever the order is.

1. Each task counts tokens into a table whose size follows that of the texts.  The sum over all tasks puts
   rare tokens first, so that passages which many documents share stay out of the
   prefixes.
2. Sets that share a prefix token are joined into neighbourhoods.  No pair of sets
   with a link lies in two neighbourhoods.  A token's sets are joined with its
   smallest one, not with one another, and sets that are equal count once.
3. Only sets with a neighbour are gathered, one neighbourhood at a time.  There,
   pairs must share prefix tokens under every one of several token orders before
   their sets are compared.  Pairs that are connected already are not compared
   again.  A large neighbourhood is cut into blocks, and every two blocks meet, so
   memory is bounded and no link is lost.

Sets are known by 64-bit hashes of their tokens, and tokens by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .components import components
from .kernels import mix, shingle_hashes, slices, text_bytes, word_hashes, word_spans
from .marks import marked, marks

TOKEN_BYTES = 6  # of text for each token, about
TOKENS_PER_COUNTER = 10  # about, up to MOST_COUNTERS
PART = 1 << 17  # counters in one row of the token table, and the least there are
MOST_COUNTERS = 1 << 26  # 64 MB of classes, which every task holds
RUN_SETS = 100_000  # sets with one prefix token that are joined in one task
BLOCK_TOKENS = 1_000_000  # tokens of the sets in one block


def token_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(row, sorted distinct n-gram hashes, hash of the set) of each text; a text
    without words has an empty set."""
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        part = data[offsets[i] : offsets[j]]
        starts, lengths, counts = word_spans(part, offsets[i : j + 1] - offsets[i])
        hashes, runs = shingle_hashes(word_hashes(part, starts, lengths), counts, size)
        at = 0
        for row, n in zip(range(i, j), runs.tolist()):
            tokens = np.sort(hashes[at : at + n])
            at += n
            if n > 1:
                tokens = tokens[np.concatenate(([True], tokens[1:] != tokens[:-1]))]
            yield row, tokens, int(set_hash(tokens))


def set_hash(tokens: np.ndarray) -> np.int64:
    total = np.add.reduce(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return mix(np.array([total + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0]


def prefix_length(n: int, percent: int) -> int:
    """Tokens of a set of n among which one is shared with any similar set."""
    return n + 1 + (-percent * n // 100)


def short_prefix_length(n: int, percent: int) -> int:
    """The same, for the smaller set of a pair."""
    return n + 1 + (-2 * percent * n // (100 + percent))


def n_counters(text_bytes: int) -> int:
    """Counters for the tokens of so many bytes of text, a power of two."""
    wanted = text_bytes // (TOKEN_BYTES * TOKENS_PER_COUNTER)
    return min(max(PART, 1 << wanted.bit_length()), MOST_COUNTERS)


def _slots(tokens: np.ndarray, counters: int) -> np.ndarray:
    return (tokens >> np.uint64(65 - counters.bit_length())).astype(np.int64)


def _describe(docs: DataFrame, size: int, folder: str, counters: int) -> None:
    """Write each document's set hash and size, and each task's token counts."""
    parts = counters // PART

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint16)
        schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()), ("part", pa.int32()), ("counts", pa.binary())])
        for batch in batches:
            ids, found = batch.column(0), list(token_sets(batch.column(1), size))
            for k in range(0, len(found), 512):
                slots, more = np.unique(_slots(np.concatenate([t for _, t, _ in found[k : k + 512]]), counters), return_counts=True)
                counts[slots] = np.minimum(counts[slots] + more, 65535)
            n = pa.array([len(t) for _, t, _ in found], pa.int64())
            node = pa.array([h if len(t) else None for _, t, h in found], pa.int64())
            blank = [pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())]
            yield pa.RecordBatch.from_arrays([ids, n, node, *blank], schema=schema)
        rows = [zlib.compress(c.tobytes(), 1) for c in np.split(counts, parts)]
        blank = [pa.nulls(parts, pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*blank, pa.array(range(parts), pa.int32()), pa.array(rows, pa.binary())], schema=schema)

    docs.mapInArrow(run, "id long, n long, node long, part int, counts binary").write.parquet(folder)


def _rarity(described: DataFrame, counters: int) -> np.ndarray:
    """A class from 0 (rare) to 255 for every counter, a byte each."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(zlib.decompress(counts.as_py()), np.uint16)
                sums[part] = sums[part] + counts if part in sums else counts.astype(np.int64)
        for part, total in sums.items():
            level = np.minimum(4 * np.log2(1 + total), 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()], pa.binary())], ["part", "level"])

    counts = described.filter("part IS NOT NULL").select("part", "counts")
    rows = counts.repartition("part").mapInArrow(add, "part int, level binary").collect()
    level = np.zeros(counters, np.uint8)
    for part, part_level in rows:
        level[part * PART : (part + 1) * PART] = np.frombuffer(part_level, np.uint8)
    return level


def _postings(docs: DataFrame, size: int, percent: int, levels: Broadcast, run_sets: int) -> DataFrame:
    """The prefix tokens of every set, rare ones first: (token, share, node, n, short).
    Sets that a task has had already are left out.  ``share`` parts the sets of a
    frequent token, as estimated from its class; it is -1 for other tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = levels.value, set()
        for batch in batches:
            keys, nodes, sizes, shorts = [], [], [], []
            for _, tokens, node in token_sets(batch.column(0), size):
                n = len(tokens)
                if not n or node in seen:
                    continue
                seen.add(node)
                rank = level[_slots(tokens, len(level))].astype(np.uint64)
                # The class, then 56 bits of the token: the order and the token in one number.
                ordered = np.sort(rank << np.uint64(56) | mix(tokens) >> np.uint64(8))[: prefix_length(n, percent)]
                keys.append(ordered)
                nodes.append(np.full(len(ordered), node, np.int64))
                sizes.append(np.full(len(ordered), n, np.int32))
                shorts.append(np.arange(len(ordered)) < short_prefix_length(n, percent))
            if keys:
                key, node = np.concatenate(keys), np.concatenate(nodes)
                shares = np.ceil(2.0 ** ((key >> np.uint64(56)).astype(np.float64) / 4) / run_sets).astype(np.int64)
                share = np.where(shares > 1, (node & 0x7FFFFFFF) % shares, -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(share.astype(np.int32)), pa.array(node),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(shorts))],
                    ["token", "share", "node", "n", "short"])

    return docs.select("text").mapInArrow(run, "token long, share int, node long, n int, short boolean")


def neighbourhoods(docs: DataFrame, size: int, percent: int, levels: Broadcast, run_sets: int = RUN_SETS) -> DataFrame:
    """(node, component) of sets that share prefix tokens, directly or through others.

    The sets with one token are put in order of size, and each is joined with the next
    smaller one that has the token in its short prefix, unless that is too small to be
    similar.  Similar sets are then joined through those between them.  The sets of a
    frequent token are joined with the first of their share, and these with each other."""
    spark = docs.sparkSession
    folder = work_dir(spark, "runs")
    postings = _postings(docs, size, percent, levels, run_sets)
    joined = postings.selectExpr(
        "token", "share", "node", "n", "min(node) OVER (PARTITION BY token, share) AS first",
        "last(if(short, struct(n, node), null), true) OVER (PARTITION BY token, share ORDER BY n, node "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS smaller")
    kept = joined.filter(f"share >= 0 OR (smaller.n * 100L >= n * {percent}L AND smaller.node <> node)")
    kept.selectExpr("if(share >= 0, token, null) AS token", "node", "if(share >= 0, first, smaller.node) AS first").distinct().write.parquet(folder)
    runs = spark.read.parquet(folder)
    parted = runs.filter("token IS NOT NULL").groupBy("token").agg(F.min("first").alias("a"), F.collect_set("first").alias("all"))
    links = runs.selectExpr("node AS a", "first AS b").unionAll(parted.select("a", F.explode("all").alias("b")))
    return components(links)


def _sets(docs: DataFrame, size: int, near: Broadcast) -> DataFrame:
    """(node, tokens) of every set whose hash is marked, once per task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sets = [], []
            for _, tokens, node in token_sets(batch.column(0), size):
                if len(tokens) and node not in seen and marked(near.value, np.array([node]))[0]:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(tokens.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "tokens"])

    return docs.select("text").mapInArrow(run, "node long, tokens binary")


class Neighbourhood:
    """Exact groups of linked sets among those given."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        tokens, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.n_tokens, owner = len(tokens), np.repeat(np.arange(len(sets)), self.sizes)
        self.full = (flat, np.cumsum(self.sizes) - self.sizes, self.sizes)
        prefix = np.array([prefix_length(n, percent) for n in self.sizes])
        self.prefixes = []
        # Token orders: rare ones first with ties broken in two ways, and a plain shuffle.
        for counted, seed in ((True, 1), (True, 2), (False, 3)):
            shuffled = mix(tokens ^ np.uint64(seed))
            order = np.lexsort((shuffled, counts)) if counted else np.argsort(shuffled)
            place = np.empty(len(tokens), np.int64)
            place[order] = np.arange(len(tokens))
            by = np.lexsort((place[flat], owner))
            keep = np.arange(len(flat)) - np.repeat(self.full[1], self.sizes) < np.repeat(prefix, self.sizes)
            self.prefixes.append((flat[by][keep], np.cumsum(prefix) - prefix, prefix))

    def shared(self, lists: tuple, one: int, others: np.ndarray) -> np.ndarray:
        """How many tokens of its list each of the others shares with one."""
        flat, starts, lengths = lists
        mark = np.zeros(self.n_tokens, np.int32)
        mark[flat[starts[one] : starts[one] + lengths[one]]] = 1
        n = lengths[others]
        ends = np.cumsum(n)
        at = np.arange(ends[-1]) + np.repeat(starts[others] - (ends - n), n)
        return np.add.reduceat(mark[flat[at]], ends - n)

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of the others that link with one."""
        small, large = np.minimum(self.sizes[others], self.sizes[one]), np.maximum(self.sizes[others], self.sizes[one])
        others = others[100 * small >= self.percent * large]
        for lists in self.prefixes:
            if len(others):
                others = others[self.shared(lists, one, others) > 0]
        if len(others):
            both = self.shared(self.full, one, others)
            others = others[100 * both >= self.percent * (self.sizes[others] + self.sizes[one] - both)]
        return others

    def groups(self) -> np.ndarray:
        """The number of each set's group."""
        group = np.full(len(self.sizes), -1)
        for first in range(len(group)):
            if group[first] >= 0:
                continue
            group[first], queue = first, [first]
            while queue:
                open_sets = np.flatnonzero(group < 0)
                if not len(open_sets):
                    break
                found = self.linked(queue.pop(), open_sets)
                group[found] = first
                queue.extend(found.tolist())
        return group


def _compare(percent: int):
    """Links within each (component, i, j), whose rows follow one another."""

    def links(nodes: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(nodes, np.int64)
        group = Neighbourhood(sets, percent).groups()
        moved = group != np.arange(len(group))
        return ids[group[moved]], ids[moved]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets = None, [], []
        for batch in batches:
            out = []
            rows = zip(*[batch.column(k).to_pylist() for k in range(4)], batch.column(4))
            for component, i, j, node, tokens in rows:
                if (component, i, j) != key:
                    if len(nodes) > 1:
                        out.append(links(nodes, sets))
                    key, nodes, sets = (component, i, j), [], []
                nodes.append(node)
                sets.append(np.frombuffer(tokens.as_py(), np.uint64))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b"])
        if len(nodes) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(nodes, sets)], ["a", "b"])

    return run


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text",
                       run_sets: int = RUN_SETS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Groups of documents linked by ``percent`` or more of Jaccard similarity.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links.  Words are parted by ASCII
    white space and A-Z count as a-z.  A text with fewer than ``size`` words is one
    n-gram of all its words.  Null texts and texts without words link with nothing
    and keep their own id.  A null id never names a component that has another."""
    spark = docs.sparkSession
    folder = work_dir(spark, "sets")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    counters = n_counters(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    _describe(docs, size, f"{folder}/described", counters)
    described = spark.read.parquet(f"{folder}/described")
    levels = spark.sparkContext.broadcast(_rarity(described, counters))
    near = neighbourhoods(docs, size, percent, levels, run_sets)
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    members = described.filter("part IS NULL")
    nodes = members.filter("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"), F.max("n").alias("n"))

    with_neighbour = spark.sparkContext.broadcast(marks(near, "node", near.count()))
    sets = _sets(docs, size, with_neighbour).groupBy("node").agg(F.first("tokens").alias("tokens"))
    blocks = near.join(nodes, "node").groupBy("component").agg(F.ceil(F.sum("n") / block_tokens).cast("int").alias("blocks"))
    pairs = F.expr(
        "CASE WHEN blocks < 2 THEN array(struct(0 AS i, 0 AS j)) ELSE "
        "transform(filter(sequence(0, blocks - 1), x -> x <> block), x -> struct(least(x, block) AS i, greatest(x, block) AS j)) END")
    placed = (
        near.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int"))
        .select("node", "component", F.explode(pairs).alias("pair"))
    )
    meet = sets.join(placed, "node").select("component", "pair.i", "pair.j", "node", "tokens")
    links = meet.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(_compare(percent), "a long, b long")
    groups = components(links)
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    return members.join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
