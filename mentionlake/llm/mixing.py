"""Mixing sources to target weights, with documents that may belong to several sources.

Documents are summed by the set of sources they belong to. Words then flow from
these sets to the sources' targets at the least cost: a document's first use is
free, and each further one costs more, so documents repeat only where a target
asks for it. The flow network has one node per set and source, however many
documents there are. Each set finally takes whole documents in a seeded order
until its share is reached.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlake.storage import ensure_shared_root

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 2
MAX_SETS = 100_000  # the flow is solved on the driver, for at most so many sets of sources
BROADCAST_BYTES = 32 << 20  # of names of sets, up to which their table travels to every task
SLOT_BITS = 10  # documents are dealt into 2**10 slots, and one slot of each set into 2**10 smaller ones


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, total: float, max_copies: int = MAX_COPIES) -> dict:
    """Shares of ``total`` by weight, none above ``max_copies`` times its source's size.

    What a source cannot take is dealt again to the others by weight.
    """
    result, open_sources = {}, set(sizes)
    while open_sources:
        unit = total / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > max_copies * sizes[s]}
        for s in full or open_sources:
            result[s] = float(max_copies * sizes[s]) if full else unit * weights[s]
        total -= sum(result[s] for s in full)
        open_sources = open_sources - full if full else set()
    return result


def route(capacity: dict, members: dict, wanted: dict, max_copies: int = MAX_COPIES) -> dict:
    """Words each set of sources gives in a cheapest flow that fills ``wanted`` as far as possible.

    ``capacity`` has each set's words and ``members`` its sources. The n-th copy
    of a set's documents costs n - 1 a word. Augments along cheapest paths.
    """
    arcs: list[list] = []  # target node, room left, cost; the reverse arc is next to it
    leaving = defaultdict(list)

    def arc(a, b, room: int, cost: int) -> int:
        leaving[a].append(len(arcs)), arcs.append([b, room, cost])
        leaving[b].append(len(arcs)), arcs.append([a, 0, -cost])
        return len(arcs) - 2

    given = defaultdict(list)
    for name, words in capacity.items():
        given[name] = [arc("from", ("set", name), words, copy) for copy in range(max_copies)]
        for source in members[name]:
            arc(("set", name), ("source", source), max_copies * words, 0)
    for source, words in wanted.items():
        arc(("source", source), "to", round(words), 0)
    while True:
        cost, came, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in leaving[node]:
                to, room, price = arcs[i]
                if room and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[node] + price, i
                    queue.append(to)
        if "to" not in came:
            return {name: sum(arcs[i + 1][1] for i in ids) for name, ids in given.items()}
        path, node = [], "to"
        while node != "from":
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        room = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= room
            arcs[i ^ 1][1] += room


def _for_each_set(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with a row for each set, its name first; small ones travel to the documents, whose sets may be very uneven."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if sum(4 * len(row[0]) + 64 for row in rows) <= BROADCAST_BYTES else table


def _slot(level: int) -> Column:
    return F.shiftrightunsigned("pick", 64 - (level + 1) * SLOT_BITS).bitwiseAND(F.lit((1 << SLOT_BITS) - 1))


def _cut(sized: DataFrame, open_parts: dict[str, tuple[int, int]], level: int) -> dict[str, tuple[int, int]]:
    """For each set, the slot in which the words it still has to give run out, and the words left for that slot.

    ``open_parts`` has each set's slot of the level before and the words left for it.
    """
    parts = _for_each_set(sized.sparkSession, [(name, slot, left) for name, (slot, left) in open_parts.items()], "sources string, above long, left long")
    rows = sized.join(parts, "sources")
    if level:
        rows = rows.where(_slot(level - 1) == F.col("above"))
    sums = rows.groupBy("sources", "left", _slot(level).alias("slot")).agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("sources").orderBy("slot"))
    reached = sums.withColumn("before", so_far - F.col("words")).where(F.col("before") < F.col("left"))
    last = reached.groupBy("sources").agg(F.max(F.struct("slot", (F.col("left") - F.col("before")).alias("left"), "words")).alias("cut"))
    found = {}
    for name, (slot, left, words) in last.collect():
        if level and 2 * left < words:  # the last slot is taken whole only if that comes closer
            slot -= 1
        found[name] = (slot, left)
    return found


def mix(docs: DataFrame, sources: Column, weigh, share: float, seed: int = 0, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many words to take of each document, so that every source comes near its target.

    ``sources`` is an array of the sources a document belongs to (null is a source
    of its own); ``weigh`` turns the ordered list of all sources into their
    weights; ``share`` is the mix's size relative to all documents. Returns one
    row per row of ``docs``: key, sources (as JSON), size, source_size and target (of
    the first source), copies (0, 1 or 2: documents are taken whole) and taken (the
    words of all copies). Rows with a null key or
    text stay; repeated keys are picked together. An empty table gives no rows.
    """
    ensure_shared_root(docs.sparkSession)
    sized = docs.select(
        F.col(key_col),
        F.to_json(F.array_sort(F.array_distinct(sources))).alias("sources"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key_col)).alias("pick"),
    ).checkpoint()
    sums = sized.groupBy("sources").agg(F.sum("size").alias("words")).limit(MAX_SETS + 1).collect()
    if len(sums) > MAX_SETS:
        raise ValueError(f"documents belong to over {MAX_SETS} different sets of sources")
    capacity = {row.sources: row.words for row in sums}
    members = {name: json.loads(name) for name in capacity}
    sizes = defaultdict(int)
    for name, words in capacity.items():
        for source in members[name]:
            sizes[source] += words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets(sizes, dict(zip(ordered, weigh(ordered))), share * sum(capacity.values()))
    given = route(capacity, members, wanted)

    # All documents of a set are taken `whole` times; those up to a place in the seeded order once more.
    whole = {name: given[name] // words if words else 0 for name, words in capacity.items()}
    rest = {name: (0, given[name] - whole[name] * words) for name, words in capacity.items()}
    first = _cut(sized, {name: part for name, part in rest.items() if part[1]}, 0)
    second = _cut(sized, first, 1)
    plan = [
        (name, whole[name], first.get(name, (-1,))[0], second.get(name, (-1,))[0], sizes[source := members[name][0]] if members[name] else 0, wanted[source] if members[name] else 0.0)
        for name in capacity
    ]
    table = _for_each_set(docs.sparkSession, plan, "sources string, whole long, slot long, part long, source_size long, target double")
    once_more = (_slot(0) < F.col("slot")) | ((_slot(0) == F.col("slot")) & (_slot(1) <= F.col("part")))
    taken = sized.join(table, "sources").withColumn("copies", F.col("whole") + once_more.cast("long"))
    return taken.select(key_col, "sources", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def repeating_weights(sources: list) -> list[int]:
    """5, 2, 1, 5, 2, 1 and so on."""
    return [(5, 2, 1)[i % 3] for i in range(len(sources))]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents by source, half again as large as the corpus.

    Columns: doc_id, size (words), source_size and target (of its source), taken
    (words the mix takes, repeats counted).
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    mixed = mix(docs, F.array("source"), repeating_weights, share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
