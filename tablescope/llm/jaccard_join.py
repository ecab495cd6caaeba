"""Groups of near-duplicate texts by an exact Jaccard join of their shingle sets.

Jaccard distance is a metric, which the join uses at four levels:

1.  Texts with equal sets are one point.  A point more than the allowed share of whose
    shingles no other point has is too far from all others and leaves at once.
2.  Single shingles are the pivots of the first regions: a point belongs to the regions
    of its rarest shingles, as many as two linked points can differ in and one more, so
    that linked points always meet.  Regions that share points are joined together.
3.  A family that is too large for one task is split into the Voronoi regions of some of
    its points.  Boundary points are copied to the regions that their links can reach,
    and the regions are split in the same way until each fits into a task.
4.  Inside a region whole sets are pivots as well.  All distances to a pivot are computed;
    points within the limit are linked to it, and by the triangle inequality a point
    can only be linked to others in a window around its own distance.  Points whose
    window holds their own group alone are done; the others become pivots in turn.

Large regions whose points are all equally far from each other can't be split; they are
compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.llm.components import connected_components
from tablescope.llm.recurrence import Chunks, deal, has, sorted_totals
from tablescope.llm.words import LOWER, gram_hashes, mix, range_hashes, slices, word_bounds

#: Shingle bytes of a region that one task compares with each other.
BLOCK = 32 << 20
#: Pivots that a larger region is split by.
PIVOTS = 16
#: One shingle in so many, chosen by hash, is looked up in the first step.
SAMPLED = 3
POINTS = "chunk long, point long, shingles binary"


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle, one without words has none."""
    for _, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, counts = word_bounds(data, offsets)
        words = range_hashes(data, starts, ends)
        grams = gram_hashes(words, width)
        for first, last in zip(counts[:-1], counts[1:], strict=True):
            if last - first >= width:
                yield np.unique(grams[first : last - width + 1])
            else:
                yield gram_hashes(words[first:last], last - first) if last > first else words[:0]


def point_of(shingles: np.ndarray) -> int:
    """A 64-bit id of a set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def links(sets: list[np.ndarray], percent: int, first: int | None = None) -> np.ndarray:
    """For every set the smallest index of a set that it is linked with, directly or through others.

    With first, only links between the first sets and the rest are looked for.
    """
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(sets))
    open_ = np.ones(len(sets), bool)
    if first is not None:
        open_[first:] = False
    limit = 1 - percent / 100
    held = np.zeros(codes.max() + 1, np.int32)
    for pivot in np.argsort(-sizes, kind="stable"):
        if not open_[pivot]:
            continue
        own = codes[starts[pivot] : starts[pivot] + sizes[pivot]]
        held[own] = 1
        common = np.add.reduceat(held[codes], starts)
        held[own] = 0
        union = sizes + sizes[pivot] - common
        near = 100 * common >= percent * union
        merged = np.unique(group[near])
        group[np.isin(group, merged)] = merged[0]
        open_[pivot] = False
        # A link of x lies within limit of x's own distance to the pivot: up to the first point of another group.
        distance = 1 - common / union
        foreign = distance[group != merged[0]]
        open_ &= (group != merged[0]) | (distance + limit + 1e-9 >= (foreign.min() if len(foreign) else np.inf))
    return group


def _representatives(sets: DataFrame) -> DataFrame:
    """One chunk for each distinct set, as packed values for that chunk."""

    def pack(rows: pa.Table) -> pa.Table:
        points = rows["point"].to_numpy().view(np.uint64)
        return pa.table([pa.array([rows["chunk"][0].as_py()]), pa.array([points.tobytes()], pa.binary())], ["chunk", "vals"])

    chosen = sets.where("point is not null").groupBy("point").agg(F.min("chunk").alias("chunk"))
    return chosen.groupBy("chunk").applyInArrow(pack, "chunk long, vals binary")


def _families(points: DataFrame, owners: int, percent: int) -> DataFrame:
    """point and family: points that may be linked are in one family."""

    def shingles(rows: pa.Table, _: np.ndarray) -> np.ndarray:
        return np.concatenate([np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()])

    def regions(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The pivots of every point: its rarest shingles, without those that no other point has."""
        values = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in answers["vals"].to_pylist()]])
        totals = np.concatenate([np.zeros(0, np.uint32), *[np.frombuffer(x, np.uint32) for x in answers["totals"].to_pylist()]])
        order = np.argsort(values)
        values, totals = values[order], np.append(totals[order], 0)
        pivots, owner = [], []
        for point, packed in zip(rows["point"].to_pylist(), rows["shingles"].to_pylist(), strict=True):
            own = np.frombuffer(packed, np.uint64)
            often = np.where(has(values, own), totals[np.searchsorted(values, own)], 1)
            rarest = np.lexsort((own, often))[: (100 - percent) * len(own) // 100 + 1]
            found = own[rarest[often[rarest] > 1]]
            pivots.append(found.view(np.int64))
            owner.append(np.full(len(found), point))
        return pa.table([np.concatenate(pivots), np.concatenate(owner)], ["pivot", "point"])

    totals = Chunks(points, owners).ask(shingles, recurring=sorted_totals)
    members = points.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(regions, "pivot long, point long")
    members = materialize(members)
    first = members.groupBy("pivot").agg(F.min("point").alias("a"))
    return connected_components(members.join(first, "pivot").select("a", F.col("point").alias("b")))


def _compared(points: DataFrame, members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of linked points that connect all linked points of each region; sizes has region and blocks."""

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("half", "ascending"), ("point", "ascending")])
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
        half = rows["half"].to_numpy()
        group = links(sets, percent, int((half == 0).sum()) if half.any() else None)
        point = rows["point"].to_numpy()
        linked = group != np.arange(len(group))
        return pa.table([point[group[linked]], point[linked]], ["a", "b"])

    own = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), (own > other).cast("int").alias("half"))))
    dealt = members.join(sizes, "region").select("region", F.col("point").alias("member"), pair.alias("p"))
    found = dealt.join(points, F.col("member") == F.col("point")).select("region", "p.*", "point", "shingles")
    return found.groupBy("region", "i", "j").applyInArrow(join, "a long, b long")


def _distances(points: DataFrame, members: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Every member of the large regions with its region's pivots, its distance to each and whether they are linked."""

    def measure(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("pivot")
        sizes = np.array([len(x) // 8 for x in rows["shingles"].to_pylist()], np.int64)
        if not len(sizes):
            return pa.table([[]] * 6, schema=kinds)
        values = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()])
        near, distances = [], []
        for pivot in [np.frombuffer(x, np.uint64) for x in pivots["of_pivot"].to_pylist()]:
            common = np.add.reduceat(has(pivot, values).astype(np.int64), np.cumsum(sizes) - sizes)
            union = sizes + len(pivot) - common
            near.append(100 * common >= percent * union)
            distances.append(1 - common / union)
        ids = pivots["pivot"].to_pylist()
        return pa.table([rows["region"], rows["point"], sizes * 8, [ids] * len(sizes), np.stack(near, 1).tolist(), np.stack(distances, 1).tolist()], schema=kinds)

    kinds = pa.schema([("region", pa.int64()), ("point", pa.int64()), ("size", pa.int64()), ("pivots", pa.list_(pa.int64())), ("near", pa.list_(pa.bool_())), ("distances", pa.list_(pa.float64()))])
    slices_of = large.select("region", F.ceil(4 * F.col("total") / BLOCK).cast("int").alias("slices"))
    inside = members.join(slices_of, "region").select("region", "slices", F.col("point").alias("member"))
    dealt = F.pmod(F.xxhash64("member"), F.col("slices")).cast("int").alias("slice")
    rows = inside.select("region", dealt, "member").join(points, F.col("member") == F.col("point")).select("region", "slice", "point", "shingles")
    chosen = inside.groupBy("region", "slices", F.pmod(F.xxhash64("member", "region"), F.lit(PIVOTS))).agg(F.min("member").alias("member"))
    pivots = chosen.join(points, F.col("member") == F.col("point")).select(F.col("region").alias("pivots_of"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("for_slice"), F.col("point").alias("pivot"), F.col("shingles").alias("of_pivot"))
    found = rows.groupBy("region", "slice").cogroup(pivots.groupBy("pivots_of", "for_slice")).applyInArrow(measure, "region long, point long, size long, pivots array<long>, near array<boolean>, distances array<double>")
    return materialize(found)


def _split(measured: DataFrame, percent: int) -> DataFrame:
    """Members of the Voronoi regions of the pivots: region, point, size and whole.

    A point belongs to its nearest pivot.  If it is linked to a point of an earlier
    pivot i, the triangle inequality puts it at most two limits farther from i than from
    its own pivot, so it is copied to all earlier regions in that window.  A point leaves
    if all that can be linked to it are already linked to the same pivot.  A region whose
    parts would take more than half of its comparisons stays whole.
    """
    limit = 1 - percent / 100
    foreign = measured.groupBy("region").agg(F.array(*[F.min(F.when(~F.get("near", F.lit(i)), F.get("distances", F.lit(i)))) for i in range(PIVOTS)]).alias("foreign"))
    done = F.exists(F.arrays_zip("near", "distances", "foreign"), lambda x: F.coalesce(x["near"], F.lit(False)) & (x["distances"] + limit + 1e-9 < F.coalesce(x["foreign"], F.lit(float("inf")))))
    nearest = F.array_min("distances")
    home = F.array_position("distances", nearest).cast("int")
    window = F.filter(F.sequence(F.lit(1), F.size("distances")), lambda i: (i == home) | ((i < home) & (F.get("distances", i - 1) <= nearest + 2 * limit + 1e-9)))
    copies = measured.join(foreign, "region").where(~done).select("region", "point", "size", home.alias("home"), F.explode(window).alias("part"))
    parts = copies.groupBy("region", "part").agg(F.sum("size").cast("double").alias("of_part"), F.sum(F.when(F.col("part") == F.col("home"), F.col("size"))).alias("own"))
    whole = parts.groupBy("region").agg((2 * F.sum(F.col("of_part") * F.col("of_part")) > F.sum("own") * F.sum("own").cast("double")).alias("whole"))
    kept = copies.join(whole, "region").where("not whole or part = home")
    return materialize(kept.select(F.when(F.col("whole"), F.col("region")).otherwise(F.xxhash64("region", "part")).alias("region"), "point", "size", "whole"))


def _joined(points: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of linked points that connect all linked points.

    Regions over a block are split by pivots until they fit into one or can't be
    split; those are compared block by block.
    """
    sized = points.select("point", F.octet_length("shingles").cast("long").alias("size"))
    members = materialize(sized.join(families, F.col("point") == F.col("node")).select(F.col("component").alias("region"), "point", "size", F.lit(False).alias("whole")))
    pairs = None
    while True:
        sizes = members.groupBy("region", "whole").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n")).where("n > 1")
        to_split = ~F.col("whole") & (F.col("total") > BLOCK)
        found = _compared(points, members.select("region", "point"), sizes.where(~to_split).select("region", F.ceil(F.col("total") / BLOCK).cast("int").alias("blocks")), percent)
        pairs = pairs.union(found) if pairs else found
        large = sizes.where(to_split)
        if large.isEmpty():
            return pairs
        measured = _distances(points, members, large, percent)
        linked = measured.select("point", F.explode(F.arrays_zip("pivots", "near")).alias("p")).where("p.near and p.pivots <> point")
        pairs = pairs.union(linked.select(F.col("p.pivots").alias("a"), F.col("point").alias("b")))
        members = _split(measured, percent)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    Two texts are linked when the intersection of their sets of width-word shingles,
    with A-Z in lower case, has at least percent of their union.  docs has doc_id and
    text; other columns are ignored.  A text with fewer words is one shingle; one
    without words (or null) has none and is linked with nothing.  Rows with equal
    doc_ids are texts of their own; null is no doc_id to be reached.
    """
    chunks = deal(docs.select("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(x), point_of(x) if len(x) else None) for x in shingle_sets(batch["text"], width)]
            sizes, points = zip(*sets, strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["chunk"], pa.array(points, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "chunk", "point", "n_shingles"])

    sets = materialize(chunks.rows.mapInArrow(describe, f"doc_id {kind}, chunk long, point long, n_shingles long"))
    chosen = _representatives(sets)

    def of_points(rows: pa.Table, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        left = set(wanted.view(np.int64).tolist())
        for shingles in shingle_sets(rows["text"], width):
            if len(shingles) and (point := point_of(shingles)) in left:
                left.remove(point)
                yield point, shingles

    def sampled(rows: pa.Table, wanted: np.ndarray) -> np.ndarray:
        found = [x[x % np.uint64(SAMPLED) == 0] for _, x in of_points(rows, wanted)]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def close(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Points of a chunk with few enough shingles that no other point has."""
        known = {new: np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x, np.uint64) for x, is_new in zip(answers["vals"].to_pylist(), answers["points"].to_pylist(), strict=True) if is_new == new]]) for new in (True, False)}
        shared = np.sort(known[False])
        kept = []
        for point, shingles in of_points(rows, known[True]):
            looked_up = shingles[shingles % np.uint64(SAMPLED) == 0]
            if 100 * (~has(shared, looked_up)).sum() <= (100 - percent) * len(shingles):
                kept.append((rows["chunk"][0].as_py(), point, shingles.tobytes()))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*kept, strict=True) if kept else ([], [], []), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["chunk", "point", "shingles"])

    shared = chunks.ask(sampled, chosen).select("chunk", "vals", F.lit(False).alias("points"))
    points = materialize(chunks.cogrouped(close, POINTS, shared.union(chosen.select("chunk", "vals", F.lit(True)))))
    found = connected_components(_joined(points, _families(points, chunks.owners, percent), percent))

    smallest = sets.where("point is not null").groupBy("point").agg(F.min("doc_id").alias("first"))
    members = smallest.join(found, F.col("point") == F.col("node"), "left").select("point", "first", F.coalesce("component", "point").alias("component"))
    reached = members.groupBy("component").agg(F.min("first").alias("component_id"))
    of_point = members.join(reached, "component").select(F.col("point").alias("of"), "component_id")
    return sets.join(of_point, F.col("point") == F.col("of"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs, as they are, without those that have a near-duplicate with a smaller doc_id.

    Rows are told apart by doc_id and text: of rows that share an id, only those whose
    own text has a near-duplicate go.
    """
    groups = near_duplicates(docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text"), width, percent)
    gone = groups.where("component_id < doc_id").select(F.col("doc_id.doc_id").alias("gone_id"), F.col("doc_id.text_hash").alias("gone_hash"))
    return docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_hash"]), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
