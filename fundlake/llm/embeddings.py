"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a distance epsilon of each other, also
after projection onto a few orthogonal directions. Vectors are sorted by the cells, epsilon
wide, of a grid over their leading principal directions, and cut into blocks. Only blocks of
one label whose bounding boxes come that close are joined: their intervals are halved again and
again, far halves skipped, and what remains is compared by exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connect, to_stars
from fundlake.session import checkpoint_dir

#: Directions of the grid, vectors in a block (a power of two) and in an interval that is not halved further.
DIRECTIONS, BLOCK, LEAF = 4, 2048, 256
#: The principal directions are fitted on about so many vectors; any directions give the same links.
FITTED = 10_000


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of length one in double precision, scaled first so that no square over- or underflows."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def principal_directions(vectors: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """By vector length, orthogonal directions in which a sample varies most."""
    sizes = np.array([len(v) for v in vectors])
    return {int(n): np.linalg.svd(unit_vectors(vectors.filter(pa.array(sizes == n)), n), full_matrices=False)[2][:DIRECTIONS].T for n in np.unique(sizes)}


def join_intervals(rows: tuple[np.ndarray, np.ndarray], places: tuple[np.ndarray, np.ndarray], least: float, reach: float, same: bool) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start in either sequence and links (as a matrix) of all intervals that may hold any."""

    def halve(a: int, b: int, c: int, d: int) -> Iterator[tuple[int, int, np.ndarray]]:
        one, two = places[0][a:b], places[1][c:d]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if (gap * gap).sum() > reach * reach:
            return
        if max(b - a, d - c) <= LEAF:
            links = rows[0][a:b] @ rows[1][c:d].T >= least
            if same and a == c:
                links &= np.arange(d - c) > np.arange(b - a)[:, None]
            if links.any():
                yield a, c, links
            return
        x, y = (a + b + 1) // 2, (c + d + 1) // 2
        for i, j in ((a, x), (x, b)):
            for k, m in ((c, y), (y, d)):
                if i < j and k < m and not (same and k < i):
                    yield from halve(i, j, k, m)

    yield from halve(0, len(rows[0]), 0, len(rows[1]))


def vector_links(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id) per row of ``vectors`` (vec_id, embedding, label).

    Rows link if their labels are equal, their vectors equally long and the cosine at least ``least``.
    Null labels, and vectors that are null, empty, zero or hold a null or non-finite number, link with
    nothing. n_links counts the other rows linked directly, component_id is the smallest vec_id
    reachable. Equal vectors are joined once and counted by their number."""
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    infinite = float("inf")
    usable = F.coalesce(F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
                        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"), F.monotonically_increasing_id().alias("row"),
                          F.xxhash64("embedding").alias("h"), F.xxhash64("label", "embedding").alias("g")).checkpoint()
    same = ["label", "h", "g"]
    distinct = rows.where("usable").groupBy(*same).agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
    total = rows.count()
    sample = rows.where("usable").where(F.pmod("h", F.lit(1 << 20)) < int((1 << 20) * min(1.0, FITTED / max(1, total)))).select("embedding").toArrow()
    directions = principal_directions(sample["embedding"])
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    @F.arrow_udf("array<double>")
    def project(embedding: pa.Array) -> pa.Array:
        out = np.zeros((len(embedding), DIRECTIONS))
        sizes = embedding.value_lengths().to_numpy(zero_copy_only=False)
        for n in np.unique(sizes):
            axes = directions.get(int(n), np.eye(int(n))[:, :DIRECTIONS])
            out[sizes == n, : axes.shape[1]] = unit_vectors(embedding.filter(pa.array(sizes == n)), int(n)) @ axes
        return pa.FixedSizeListArray.from_arrays(pa.array(out.reshape(-1)), DIRECTIONS).cast(pa.list_(pa.float64()))

    placed = distinct.select("label", F.size("embedding").alias("length"), "node", "copies", "embedding", project("embedding").alias("place"))
    order = ["label", "length", *[F.floor(F.col("place")[i] / reach) for i in range(DIRECTIONS)], "node"]
    kind = ["label", "length"]
    blocks = placed.repartitionByRange(max(1, total // (4 * BLOCK)), *order).sortWithinPartitions(*order).withColumn(
        "block", F.floor(F.monotonically_increasing_id() / BLOCK)).checkpoint()
    boxes = blocks.groupBy(*kind, "block").agg(*[f(F.col("place")[i]).alias(f"{n}{i}") for i in range(DIRECTIONS) for n, f in (("low", F.min), ("high", F.max))])
    other = boxes.select(*kind, *[F.col(c).alias(f"_{c}") for c in boxes.columns[2:]])
    gaps = [F.greatest(F.lit(0.0), F.col(f"low{i}") - F.col(f"_high{i}"), F.col(f"_low{i}") - F.col(f"high{i}")) for i in range(DIRECTIONS)]
    pairs = boxes.join(other, kind).where((F.col("block") <= F.col("_block")) & (sum(g * g for g in gaps) <= reach * reach)).select(
        *kind, F.col("block").alias("one"), F.col("_block").alias("two"))
    sides = pairs.select(*kind, "one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    met = sides.join(blocks, [*kind, "block"]).select(*kind, "one", "two", "block", "node", "copies", "embedding", "place")

    def compare(table: pa.Table) -> pa.Table:
        size = table["length"][0].as_py()
        order = np.lexsort([table["node"].to_numpy(), *[np.floor(p / reach) for p in reversed(np.stack(table["place"].to_numpy()).T)]])
        table = table.take(pa.array(order))
        first = table["block"].to_numpy() == table["one"][0].as_py()
        same = table["one"][0] == table["two"][0]
        unit, place = unit_vectors(table["embedding"], size), np.stack(table["place"].to_numpy())
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        at = (np.flatnonzero(first), np.flatnonzero(first if same else ~first))
        count, left, right = np.zeros(len(node), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b, links in join_intervals((unit[at[0]], unit[at[1]]), (place[at[0]], place[at[1]]), least, reach, same):
            i, j = at[0][a : a + links.shape[0]], at[1][b : b + links.shape[1]]
            count[i] += links @ copies[j]
            count[j] += copies[i] @ links
            x, y = to_stars(*(node[k[n]] for k, n in zip((i, j), np.nonzero(links))))
            left.append(x)
            right.append(y)
        root = dict(zip(*(x.tolist() for x in to_stars(np.concatenate(left), np.concatenate(right)))))
        some = np.flatnonzero(count)
        return pa.table({"node": node[some], "n": count[some], "root": pa.array([root.get(x, x) for x in node[some].tolist()], pa.int64())})

    linked = met.groupBy(*kind, "one", "two").applyInArrow(compare, "node long, n long, root long").checkpoint()
    counts = linked.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connect(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("root", "top")
    found = distinct.select(*same, "node", "copies").join(counts, "node", "left").join(roots, "node", "left").select(
        *same, F.lit(True).alias("usable"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("top", "node").alias("top"))
    out = rows.select("vec_id", "row", "usable", *same).join(found, [*same, "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("top", "row").alias("top"))
    return out.join(out.groupBy("top").agg(F.min("vec_id").alias("component_id")), "top").select("vec_id", "n_links", "component_id")
