"""Clustering of entities (customers, products, countries) on standardized
features: scaling and outlier flags, k-means with restarts, silhouette,
Ward agglomeration, PCA and cluster descriptions.

Points are DataFrames with an id column and one double column per feature.
Nothing here holds all points in one task or on the driver: k-means and PCA
are MLlib jobs (only centres and loadings reach the driver), and the
steps that compare points (silhouette, Ward nearest neighbours) run
blockwise: pairs of blocks meet in one task, which reduces them with NumPy
to per-point figures.  Ward's search skips blocks that lie too far away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.stats import safe_ratio
from tillroll.session import cut_lineage

SEED = 42
N_STARTS = 10
KMEANS_MAX_ITER = 300
KMEANS_TOL = 1e-6
BLOCK_ROWS = 1024

# Words left out of cluster keywords.
STOP_WORDS = ["OF", "THE", "AND", "WITH", "A", "IN", "TO", "FOR", "&", "-", "SET"]


# -- scaling and outliers -------------------------------------------------------


def moments(df: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """Mean and population sd of each column; nulls don't count.

    Values are rounded to 13 digits of the largest one and summed as whole
    numbers, so that neither order nor partitioning changes a digit.
    """
    tops = df.agg(*[F.max(F.abs(F.col(c))) for c in cols]).first()
    scales = [10.0 ** (13 - math.ceil(math.log10(top))) if top else 1.0 for top in tops]
    sums = []
    for c, scale in zip(cols, scales, strict=True):
        whole = F.round(F.col(c).cast("double") * scale).cast("decimal(14,0)")
        sums += [F.count(c), F.sum(whole), F.sum((whole * whole).cast("decimal(28,0)"))]
    row, out = df.agg(*sums).first(), {}
    for k, (c, scale) in enumerate(zip(cols, scales, strict=True)):
        n, total, squares = (int(v or 0) for v in row[3 * k : 3 * k + 3])
        variance = Fraction(n * squares - total * total, n * n) if n else Fraction(0)
        out[c] = float(Fraction(total, n or 1)) / scale, math.sqrt(variance) / scale
    return out


def standardize(df: DataFrame, cols, prefix: str = "s_") -> DataFrame:
    """(x - mean) / population sd per column; a constant column becomes 0.

    ``df`` is read three times, so it should be a written table.
    """
    found = moments(df, cols)
    return df.withColumns({f"{prefix}{c}": (F.col(c) - mean) / sd if sd > 0 else F.lit(0.0) for c, (mean, sd) in found.items()})


def zscore_filter(df: DataFrame, cols, threshold: float = 3.0) -> DataFrame:
    """z scores (population sd, 0 for a zero sd) and ``kept`` = |z| < t on
    every column, from one pass of means and sds."""
    flagged = standardize(df, cols, prefix="z_")
    kept = F.lit(True)
    for c in cols:
        kept = kept & (F.abs(F.col(f"z_{c}")) < threshold)
    return flagged.withColumn("kept", kept)


# -- k-means --------------------------------------------------------------------


def _vectors(points: DataFrame, feats) -> DataFrame:
    return VectorAssembler(inputCols=list(feats), outputCol="features").transform(points)


def total_sum_of_squares(points: DataFrame, feats) -> DataFrame:
    """k = 1: squared distance of every point to the overall mean."""
    m = F.broadcast(points.agg(*[F.avg(c).alias(f"_m_{c}") for c in feats]))
    ss = sum(F.pow(F.col(c) - F.col(f"_m_{c}"), 2) for c in feats)
    return points.crossJoin(m).agg(F.sum(ss).alias("wcss"))


def _fit(vecs: DataFrame, k: int, seed: int):
    km = KMeans(k=k, seed=seed, maxIter=KMEANS_MAX_ITER, tol=KMEANS_TOL, featuresCol="features")
    return km.fit(vecs)


def best_kmeans(vecs: DataFrame, k: int, seed: int = SEED, starts: int = N_STARTS):
    """Best (lowest cost) of ``starts`` seeded MLlib k-means runs; the
    starts run as concurrent Spark jobs."""
    seeds = [seed + i for i in range(starts)]
    with ThreadPoolExecutor(max_workers=min(starts, 8)) as pool:
        models = list(pool.map(lambda s: _fit(vecs, k, s), seeds))
    costs = [m.summary.trainingCost for m in models]
    return models[int(np.argmin(costs))]


def _relabel_expr(model, feats):
    """Map MLlib cluster ids to labels ordered by centre coordinates."""
    centres = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: (centres[i], i))
    mapping = {old: new for new, old in enumerate(order)}
    pairs = []
    for old, new in mapping.items():
        pairs += [F.lit(old), F.lit(new)]
    return F.create_map(*pairs)


def assign_with_model(points: DataFrame, feats, model) -> DataFrame:
    """Label each point (labels ordered by centre), with its distance to the
    mean of its label's points."""
    vecs = _vectors(points, feats)
    pred = model.setPredictionCol("_pred").transform(vecs).drop("features")
    labelled = pred.withColumn("label", F.element_at(_relabel_expr(model, feats), F.col("_pred")).cast("int")).drop(
        "_pred"
    )
    means = labelled.groupBy("label").agg(*[F.avg(c).alias(f"_c_{c}") for c in feats])
    # k rows, one per cluster: a bounded broadcast.
    joined = labelled.join(F.broadcast(means), "label")
    d2 = sum(F.pow(F.col(c) - F.col(f"_c_{c}"), 2) for c in feats)
    return joined.withColumn("distance", F.sqrt(d2)).drop(*[f"_c_{c}" for c in feats])


def kmeans_assign(points: DataFrame, feats, k: int, seed: int = SEED, starts: int = N_STARTS) -> DataFrame:
    """Best-of-starts Euclidean k-means labels and distances."""
    vecs = cut_lineage(_vectors(points, feats))
    model = best_kmeans(vecs, k, seed, starts)
    return assign_with_model(points, feats, model)


def wcss(assigned: DataFrame, feats) -> DataFrame:
    """Within-cluster sum of squares of labelled points."""
    return assigned.agg(F.sum(F.pow(F.col("distance"), 2)).alias("wcss"))


def kmeans_sweep(points: DataFrame, feats, ks, seed: int = SEED, starts: int = N_STARTS):
    """Best model per k (k >= 2), fitted once and shared by the elbow and
    the silhouette tables."""
    vecs = cut_lineage(_vectors(points, feats))
    return {k: best_kmeans(vecs, k, seed, starts) for k in ks if k >= 2}


def kmeans_elbow(points: DataFrame, feats, ks, models=None) -> DataFrame:
    """(k, wcss) for each k; k = 1 is the exact total sum of squares."""
    models = models if models is not None else kmeans_sweep(points, feats, ks)
    spark = points.sparkSession
    rows = []
    for k in ks:
        if k == 1:
            rows.append((1, total_sum_of_squares(points, feats).collect()[0]["wcss"]))
        else:
            rows.append((k, wcss(assign_with_model(points, feats, models[k]), feats).collect()[0]["wcss"]))
    return spark.createDataFrame(rows, "k int, wcss double")


# -- blockwise pair computations --------------------------------------------------


def _blocks(n: int, block_rows: int = BLOCK_ROWS) -> int:
    return max(1, math.ceil(n / block_rows))


def _large_block(n: int) -> int:
    """Rows of a block when a table is compared with itself: small tables still get enough pairs of blocks for all cores."""
    return min(max(BLOCK_ROWS, n // 16), 16 * BLOCK_ROWS)


def _pair_blocks(left: DataFrame, right: DataFrame, lkey: str, rkey: str, n_left: int, n_right: int):
    """Replicate left rows over right blocks and right rows over left blocks
    so that each (left block, right block) pair meets in one group.  Rows
    grow by the number of blocks, never by the number of pairs."""
    bl, br = _blocks(n_left), _blocks(n_right)
    lb = left.withColumn("_bl", F.pmod(F.xxhash64(lkey), F.lit(bl))).withColumn(
        "_br", F.explode(F.sequence(F.lit(0), F.lit(br - 1)))
    )
    rb = right.withColumn("_br", F.pmod(F.xxhash64(rkey), F.lit(br))).withColumn(
        "_bl", F.explode(F.sequence(F.lit(0), F.lit(bl - 1)))
    )
    return lb, rb


def silhouette_sums(left: DataFrame, right: DataFrame, feats, n_left: int, n_right: int) -> DataFrame:
    """For each left point and each right label: sum of Euclidean distances
    to that label's right points and their count."""
    lf = left.select(F.col("id").alias("lid"), *feats)
    rf = right.select(F.col("id").alias("rid"), F.col("label").alias("rlabel"), *[F.col(c).alias(f"r_{c}") for c in feats])
    lb, rb = _pair_blocks(lf, rf, "lid", "rid", n_left, n_right)
    cols = list(feats)
    rcols = [f"r_{c}" for c in cols]

    # Self-contained (no package imports) so executors need only NumPy and
    # pandas.
    def reduce_block(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        def sq_dist(a, b):
            d2 = np.zeros((a.shape[0], b.shape[0]))
            for j in range(a.shape[1]):
                diff = a[:, j][:, None] - b[:, j][None, :]
                d2 += diff * diff
            return d2

        if lp.empty or rp.empty:
            return pd.DataFrame({"lid": [], "rlabel": [], "dsum": [], "cnt": []})
        d = np.sqrt(sq_dist(lp[cols].to_numpy(float), rp[rcols].to_numpy(float)))
        labels = rp["rlabel"].to_numpy()
        out = []
        for lab in np.unique(labels):
            mask = labels == lab
            out.append(
                pd.DataFrame(
                    {"lid": lp["lid"].to_numpy(), "rlabel": lab, "dsum": d[:, mask].sum(axis=1), "cnt": int(mask.sum())}
                )
            )
        return pd.concat(out, ignore_index=True)

    schema = "lid bigint, rlabel int, dsum double, cnt bigint"
    sums = lb.groupBy("_bl", "_br").cogroup(rb.groupBy("_bl", "_br")).applyInPandas(reduce_block, schema)
    return sums.groupBy("lid", "rlabel").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt"))


def _silhouette_from_sums(left: DataFrame, sums: DataFrame) -> DataFrame:
    """Per left point: s = (b - a) / max(a, b), 0 in a singleton cluster."""
    own = left.select(F.col("id").alias("lid"), F.col("label").alias("own"))
    j = sums.join(own, "lid")
    per_point = j.groupBy("lid", "own").agg(
        F.max(F.when(F.col("rlabel") == F.col("own"), F.col("dsum"))).alias("_ad"),
        F.max(F.when(F.col("rlabel") == F.col("own"), F.col("cnt"))).alias("_an"),
        F.min(F.when(F.col("rlabel") != F.col("own"), F.col("dsum") / F.col("cnt"))).alias("b"),
    )
    a = F.col("_ad") / (F.col("_an") - 1)
    s = F.when((F.col("_an") <= 1) | F.col("b").isNull(), 0.0).otherwise(
        F.coalesce(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b"))), F.lit(0.0))
    )
    return per_point.select("lid", s.alias("s"))


def _numbered(labelled: DataFrame, feats, id_col: str) -> DataFrame:
    """Points with a numeric id (their position in id order)."""
    pts = labelled.select(F.col(id_col).alias("_key"), F.col("label").cast("int"), *feats)
    return cut_lineage(_dense_index(pts, "_key", "id").drop("_key"))


def silhouette(labelled: DataFrame, feats, id_col: str) -> DataFrame:
    """Exact mean silhouette with plain Euclidean distance."""
    clusters = labelled.agg(F.count_distinct("label").cast("int").alias("clusters"))
    score = silhouettes(labelled, feats, id_col, ["label"])["label"]
    return clusters.select(F.lit(score).cast("double").alias("score"), "clusters")


def silhouettes(points: DataFrame, feats, id_col: str, labels: list[str], block_rows: int | None = None) -> dict[str, float]:
    """Mean silhouette of several labellings of the same points, from one pass over all pairs.

    Points are dealt to blocks, and each pair of blocks meets once, in one
    task: its distances serve the points of both blocks and all labellings.
    Every block adds a copy of each point and of its sums, so large tables get
    large blocks (or blocks of ``block_rows``), whose distances are taken in slices.
    labels: columns with whole numbers from 0.  Without points there are no scores.
    """
    cols, spark = list(feats), points.sparkSession
    points = cut_lineage(points.select(F.col(id_col).alias("id"), *[F.col(c).cast("double") for c in cols], *labels), "labelled")
    n, *tops = points.agg(F.count(F.lit(1)), *[F.max(c) for c in labels]).first()
    if n == 0:
        return {}
    blocks, starts = _blocks(n, block_rows or _large_block(n)), np.cumsum([0, *(t + 1 for t in tops)])
    sizes = np.zeros(starts[-1])
    for start, c in zip(starts, labels, strict=False):
        for r in points.groupBy(c).count().collect():
            sizes[start + r[c]] = r["count"]
    shared = spark.sparkContext.broadcast((starts, sizes))

    def places(part: pd.DataFrame) -> np.ndarray:
        return part[labels].to_numpy(np.int64) + shared.value[0][:-1]

    def add_distances(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        sides = [pair[pair["_block"] == b] for b in sorted({key[0], key[1]})]
        first, second = sides[0], sides[-1]
        a, b = first[cols].to_numpy(), second[cols].to_numpy()

        def member(part: pd.DataFrame) -> np.ndarray:
            out = np.zeros((len(part), len(shared.value[1])))
            np.put_along_axis(out, places(part), 1.0, axis=1)
            return out

        of_first, of_second = member(first), member(second)
        near, far = np.zeros_like(of_first), np.zeros_like(of_second)
        for at in range(0, len(a), 256):
            rows = slice(at, at + 256)
            distance = np.sqrt(sum((a[rows, j][:, None] - b[:, j]) ** 2 for j in range(len(cols))))
            near[rows] = distance @ of_second
            if key[0] != key[1]:
                far += distance.T @ of_first[rows]
        found = [(first, near), (second, far)] if key[0] != key[1] else [(first, near)]
        return pd.concat([pd.DataFrame({"id": part["id"], "sums": list(sums)}) for part, sums in found])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, sizes = shared.value
        for batch in batches:
            sums, own = np.stack(batch["sums"].to_numpy()).reshape(len(batch), -1), places(batch)
            rows = np.arange(len(batch))
            for k, name in enumerate(labels):
                mine, span = own[:, k], slice(starts[k], starts[k + 1])
                with np.errstate(divide="ignore", invalid="ignore"):
                    means = np.where(sizes[span] > 0, sums[:, span] / sizes[span], np.inf)
                    means[rows, mine - starts[k]] = np.inf
                    near, a = means.min(axis=1), sums[rows, mine] / (sizes[mine] - 1)
                    s = (near - a) / np.maximum(a, near)
                s[(sizes[mine] <= 1) | ~np.isfinite(near) | ~np.isfinite(s)] = 0.0
                yield pd.DataFrame({"name": [name], "total": [s.sum()]})

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = points.withColumn("_block", block).withColumn("_other", every)
    dealt = dealt.withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")})
    kind = points.schema["id"].dataType.simpleString()
    sums = dealt.groupBy("_low", "_high").applyInPandas(add_distances, f"id {kind}, sums array<double>")
    added = sums.groupBy("id").agg(*[F.sum(F.col("sums")[k]).alias(f"_{k}") for k in range(len(sizes))])
    added = added.select("id", F.array(*[f"_{k}" for k in range(len(sizes))]).alias("sums"))
    totals = added.join(points.select("id", *labels), "id").mapInPandas(score, "name string, total double")
    return {r.name: r.total / n for r in totals.groupBy("name").agg(F.sum("total").alias("total")).collect()}


def sampled_silhouette(labelled: DataFrame, feats, id_col: str, sample: int = 5000, seed: int = SEED) -> DataFrame:
    """Silhouette of a seeded exact-size sample, each sampled point scored
    exactly against all points."""
    pts = _numbered(labelled, feats, id_col)
    n = pts.count()
    chosen = pts.orderBy(F.xxhash64(F.lit(seed), F.col("id")), "id").limit(sample)
    chosen = cut_lineage(chosen)
    m = chosen.count()
    per_point = _silhouette_from_sums(chosen, silhouette_sums(chosen, pts, feats, m, n))
    return per_point.agg(F.avg("s").alias("score"), F.count(F.lit(1)).alias("sampled"))


def select_k(points: DataFrame, feats, id_col: str, ks, models=None) -> DataFrame:
    """Silhouette per k of the best k-means; the first best k is marked."""
    models = models if models is not None else kmeans_sweep(points, feats, ks)
    labelled = points.select(id_col, *feats)
    for k in ks:
        labelled = assign_with_model(labelled, feats, models[k]).withColumnRenamed("label", f"label_{k}").drop("distance")
    scores = silhouettes(labelled, feats, id_col, [f"label_{k}" for k in ks])
    best = max(ks, key=lambda k: (scores[f"label_{k}"], -k), default=None) if scores else None
    rows = [(k, scores.get(f"label_{k}"), k == best) for k in ks]
    return points.sparkSession.createDataFrame(rows, "k int, score double, is_best boolean")


# -- Ward agglomeration -----------------------------------------------------------


def _closest(left: pd.DataFrame, right: pd.DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The right cluster at the smallest Ward distance of each left one (ties to the smaller id), and that distance.

    Left clusters are taken in slices, so that memory doesn't grow with their number.
    """
    right = right.sort_values("cid")
    ids, b, nb = right["cid"].to_numpy(), right[cols].to_numpy(float), right["size"].to_numpy(float)
    near, dist = np.empty(len(left), np.int64), np.empty(len(left))
    for at in range(0, len(left), BLOCK_ROWS):
        part, rows = left.iloc[at : at + BLOCK_ROWS], slice(at, at + BLOCK_ROWS)
        a, na = part[cols].to_numpy(float), part["size"].to_numpy(float)[:, None]
        ward = np.sqrt(2.0 * na * nb / (na + nb) * sum((a[:, [j]] - b[:, j]) ** 2 for j in range(len(cols))))
        ward[part["cid"].to_numpy()[:, None] == ids] = np.inf
        best = ward.argmin(axis=1)
        near[rows], dist[rows] = ids[best], ward[np.arange(len(part)), best]
    return near, dist


def _in_space_order(clusters: DataFrame, cols: list[str], parts: int) -> DataFrame:
    """Deals clusters to blocks of neighbours, along a curve that fills the space (Z-order)."""
    low, high = (clusters.agg(*[f(c) for c in cols]).first() for f in (F.min, F.max))
    bits = 62 // len(cols)
    key = F.lit(0).cast("long")
    for j, (c, a, b) in enumerate(zip(cols, low, high, strict=True)):
        step = F.floor((F.col(c) - a) / ((b - a) or 1.0) * (2**bits - 1)).cast("long")
        for bit in range(bits):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), bit * len(cols) + j))
    placed = clusters.withColumn("_key", key).repartitionByRange(parts, "_key", "cid").drop("_key")
    return cut_lineage(placed.withColumn("block", F.spark_partition_id()), "blocks")


def _nearest_neighbours(clusters: DataFrame, feats, n: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each cluster: the cluster at the smallest Ward distance (ties to
    the smaller id).

    The nearest one in a cluster's own block bounds the distance; only
    blocks whose bounding box comes as near are searched too.
    """
    cols = list(feats)
    placed = _in_space_order(clusters, cols, _blocks(n, block_rows))
    fields = ", ".join(["cid bigint", "size bigint", *[f"{c} double" for c in cols], "block int, nn bigint, dist double"])

    def inside(part: pd.DataFrame) -> pd.DataFrame:
        near, dist = _closest(part, part, cols)
        return part.assign(nn=near, dist=dist)

    own = cut_lineage(placed.groupBy("block").applyInPandas(inside, fields), "neighbours")
    boxes = placed.groupBy("block").agg(F.min("size"), *[f(c) for c in cols for f in (F.min, F.max)]).collect()
    shared = clusters.sparkSession.sparkContext.broadcast(np.array([list(r) for r in boxes], float))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        box = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                gap = np.zeros((len(part), len(box)))
                for j, c in enumerate(cols):
                    x = part[c].to_numpy(float)[:, None]
                    gap += np.maximum(0, np.maximum(box[:, 2 + 2 * j] - x, x - box[:, 3 + 2 * j])) ** 2
                size = part["size"].to_numpy(float)[:, None]
                least = np.sqrt(2.0 * size * box[:, 1] / (size + box[:, 1]) * gap) * (1 - 1e-9)
                row, target = np.nonzero((least <= part["dist"].to_numpy()[:, None]) & (box[:, 0] != part["block"].to_numpy()[:, None]))
                yield part.iloc[row].assign(block=box[target, 0].astype(np.int32))

    def outside(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if visitors.empty or block.empty:
            return pd.DataFrame({"cid": [], "nn": [], "dist": []})
        near, dist = _closest(visitors, block, cols)
        return pd.DataFrame({"cid": visitors["cid"], "nn": near, "dist": dist})

    visits = own.mapInPandas(visit, fields).groupBy("block")
    more = visits.cogroup(placed.groupBy("block")).applyInPandas(outside, "cid bigint, nn bigint, dist double")
    found = own.select("cid", "nn", "dist").unionByName(more).where(F.col("dist") < float("inf"))
    best = found.groupBy("cid").agg(F.min(F.struct("dist", "nn")).alias("b"))
    return best.select("cid", "b.nn", "b.dist")


_MERGES = "round int, a bigint, b bigint, height double, size bigint"
_EQUAL_ROUNDS = 1 << 30


def _merge_equal_points(leaves: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Clusters of equal points, and the merges at height 0 that make them, one after another in the order of ids."""
    same = Window.partitionBy(*cols).orderBy("leaf")
    place, first = F.row_number().over(same), F.first("leaf").over(same)
    ranked = leaves.select(first.alias("a"), F.col("leaf").alias("b"), place.alias("place"))
    merges = ranked.where("place > 1").select((F.col("place") - _EQUAL_ROUNDS).alias("round"), "a", "b", F.lit(0.0).alias("height"), F.col("place").cast("bigint").alias("size"))
    clusters = leaves.groupBy(*cols).agg(F.min("leaf").alias("cid"), F.count(F.lit(1)).alias("size"))
    return clusters.select("cid", "size", *cols), merges


FINISH_CLUSTERS = 10_000
CELL_CLUSTERS = 4_000
_CELL_SAMPLE = 100_000  # rows that say where space is cut; they change the sizes of cells, not the tree


def _merge_by_chain(clusters: pd.DataFrame, cols: list[str], first_round: int, box: np.ndarray | None = None, least: float = 1.0) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Merges clusters by the nearest-neighbour chain, one round for each merge. Gives the merges and the clusters left.

    box: the lowest and highest coordinates of the cell that holds the clusters, if others
    of at least ``least`` points lie outside it. A cluster whose nearest neighbour may be
    one of those stays as it is, and so do the clusters that lead to it.
    """
    clusters = clusters.sort_values("cid")
    ids, size = clusters["cid"].to_numpy(), clusters["size"].to_numpy(float)
    x = clusters[cols].to_numpy(float)
    alive, open_ = np.ones(len(ids), dtype=bool), np.ones(len(ids), dtype=bool)
    done, chain, merges = [], [], []
    while True:
        if not chain:
            if 2 * np.count_nonzero(alive) < len(ids):
                ids, size, x, open_ = ids[alive], size[alive], x[alive], open_[alive]
                alive = np.ones(len(ids), dtype=bool)
            start = int(np.argmax(open_))
            if not open_[start] or np.count_nonzero(alive) < 2:
                break
            chain.append(start)
        at = chain[-1]
        squares = (x[:, 0] - x[at, 0]) ** 2
        for j in range(1, len(cols)):
            squares += (x[:, j] - x[at, j]) ** 2
        ward = np.sqrt(2.0 * size[at] * size / (size[at] + size) * squares)
        ward[~alive] = np.inf
        ward[at] = np.inf
        near = int(np.argmin(ward))
        if box is not None:
            gap = min((x[at] - box[0]).min(), (box[1] - x[at]).min())
            outside = math.sqrt(2.0 * size[at] * least / (size[at] + least)) * gap * (1 - 1e-9)
            if not open_[near] or ward[near] >= outside:
                open_[chain] = False
                chain = []
                continue
        if len(chain) == 1 or ward[chain[-2]] > ward[near]:
            chain.append(near)
            continue
        a, b = sorted((chain.pop(), chain.pop()))
        height, total = ward[a if b == at else b], size[a] + size[b]
        x[a] = (x[a] * size[a] + x[b] * size[b]) / total
        size[a], alive[b], open_[b] = total, False, False
        merges.append((first_round + len(merges), ids[a], ids[b], height, int(total)))
    left = pd.DataFrame({"cid": ids[alive], "size": size[alive].astype(np.int64), **{c: x[alive, j] for j, c in enumerate(cols)}})
    return pd.DataFrame(merges, columns=["round", "a", "b", "height", "size"]), left


def _cut_space(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Halves space ``depth`` times, each part across its longest side near the middle of its sample.

    Gives the column and the place of each cut, as a tree in level order, and the box of
    each cell. Another seed puts the borders elsewhere.
    """
    draw, width = np.random.default_rng(seed), sample.shape[1]
    parts, columns, places = [(sample, np.full(width, -np.inf), np.full(width, np.inf))], [], []
    for _ in range(depth):
        halves = []
        for rows, low, high in parts:
            column, place = 0, np.inf
            if len(rows) > 1:
                tails = np.quantile(rows, [0.1, 0.9], axis=0)
                side = tails[1] - tails[0]
                column = int(np.argmax(side if side.any() else np.ptp(rows, axis=0)))
                place = np.quantile(rows[:, column], draw.uniform(0.4, 0.6))
            columns.append(column)
            places.append(place)
            right, middle = rows[:, column] >= place, np.arange(width) == column
            halves += [(rows[~right], low, np.where(middle, place, high)), (rows[right], np.where(middle, place, low), high)]
        parts = halves
    return np.array(columns), np.array(places), np.array([(low, high) for _, low, high in parts])


def _merge_in_cells(clusters: DataFrame, cols: list[str], n: int, rnd: int, cell_rows: int) -> DataFrame:
    """Makes all merges that a cell of space can decide alone; each cell is one group.

    A merge has a row with a and b. The clusters that are left have one with cid.
    """
    depth = max(1, math.ceil(math.log2(n / cell_rows)))
    sample = clusters.select(*cols).sample(min(1.0, _CELL_SAMPLE / n), seed=rnd).toPandas().to_numpy(float)
    least = clusters.agg(F.min("size")).first()[0]
    shared = clusters.sparkSession.sparkContext.broadcast(_cut_space(sample, depth, rnd))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, places, _ = shared.value
        for batch in batches:
            x, node = batch[cols].to_numpy(float), np.zeros(len(batch), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), columns[node]] >= places[node])
            yield batch.assign(cell=(node - len(columns)).astype(np.int32))

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        merges, left = _merge_by_chain(group, cols, rnd, shared.value[2][key[0]], least)
        return pd.concat([left, merges]).reindex(columns=["cid", "size", *cols, "round", "a", "b", "height"]).astype({c: "Int64" for c in ("cid", "size", "round", "a", "b")})

    fields = ", ".join(["cid bigint, size bigint", *[f"{c} double" for c in cols]])
    placed = clusters.select("cid", "size", *cols).mapInPandas(place, f"{fields}, cell int")
    return cut_lineage(placed.groupBy("cell").applyInPandas(merge, f"{fields}, round int, a bigint, b bigint, height double"), "cells")


def ward_merges(points: DataFrame, feats, id_col: str, finish: int = FINISH_CLUSTERS, cell_rows: int = CELL_CLUSTERS) -> DataFrame:
    """Exact Ward linkage by merging reciprocal nearest neighbours.

    Once at most ``finish`` clusters are left, one task merges them all.

    Ward's distance is reducible, so clusters that are each other's nearest
    neighbour can merge at any time without changing the tree.  In each
    round, space is cut into cells of about ``cell_rows`` clusters, and each
    cell makes the merges that no cluster outside can affect.  When too few
    are left of those, a round looks for the nearest neighbours among all
    clusters.  The cluster table is checkpointed between rounds.  Returns the merge table
    (step, left, right, height, size) with points numbered 0..n-1 by id
    ascending and merged clusters numbered n + step - 1.
    """
    # Names of their own, as features may be called like a column of the merges.
    cols = [f"x{j}" for j in range(len(feats))]
    named = [F.col(c).alias(x) for c, x in zip(feats, cols, strict=True)]
    # Leaf numbers 0..n-1 by id ascending.
    leaves = cut_lineage(_dense_index(points.select(F.col(id_col).alias("_id"), *named), "_id", "leaf"))
    n = leaves.count()
    spark = points.sparkSession
    empty = spark.createDataFrame([], _MERGES)
    if n <= 1:
        return _number_merges(empty, n)
    clusters, equal = _merge_equal_points(leaves.select("leaf", *[(F.col(c) + 0.0).alias(c) for c in cols]), cols)
    clusters, merges = cut_lineage(clusters), [cut_lineage(equal)]
    active = clusters.count()
    rnd = 0
    while active > max(finish, 1):
        cells = _merge_in_cells(clusters, cols, active, rnd, cell_rows)
        made, last = cells.where("a is not null").agg(F.count("*"), F.max("round")).first()
        if made:
            merges.append(cells.where("a is not null").select("round", "a", "b", "height", "size"))
            clusters = cells.where("a is null").select("cid", "size", *cols)
            active, rnd = active - made, last + 1
        if 10 * made > active or active <= max(finish, 1):
            continue
        nn = _nearest_neighbours(clusters, cols, active)
        pairs = (
            nn.alias("x")
            .join(nn.alias("y"), (F.col("x.nn") == F.col("y.cid")) & (F.col("y.nn") == F.col("x.cid")))
            .where(F.col("x.cid") < F.col("y.cid"))
            .select(F.col("x.cid").alias("a"), F.col("y.cid").alias("b"), F.col("x.dist").alias("height"))
        )
        pairs = cut_lineage(pairs)
        ca = clusters.select(F.col("cid").alias("a"), F.col("size").alias("na"), *[F.col(c).alias(f"a_{c}") for c in cols])
        cb = clusters.select(F.col("cid").alias("b"), F.col("size").alias("nb"), *[F.col(c).alias(f"b_{c}") for c in cols])
        merged = pairs.join(ca, "a").join(cb, "b")
        tot = F.col("na") + F.col("nb")
        new = merged.select(
            F.col("a").alias("cid"),
            tot.alias("size"),
            *[((F.col(f"a_{c}") * F.col("na") + F.col(f"b_{c}") * F.col("nb")) / tot).alias(c) for c in cols],
        )
        gone = pairs.select(F.col("a").alias("cid")).unionByName(pairs.select(F.col("b").alias("cid")))
        nxt = clusters.join(gone, "cid", "left_anti").unionByName(new)
        # The cluster table refers to itself every round, so each round is
        # checkpointed: the plan stays small and a lost executor costs one
        # round at most.
        merges.append(cut_lineage(merged.select(F.lit(rnd).alias("round"), "a", "b", "height", tot.alias("size"))))
        clusters = cut_lineage(nxt)
        active = clusters.count()
        rnd += 1
    if active > 1:
        last = rnd

        def rest(group: pd.DataFrame) -> pd.DataFrame:
            return _merge_by_chain(group, cols, last)[0]

        merges.append(clusters.groupBy().applyInPandas(rest, _MERGES))
    all_merges = merges[0]
    for m in merges[1:]:
        all_merges = all_merges.unionByName(m)
    return _number_merges(cut_lineage(all_merges), n)


def _dense_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """0-based position of each row in ``key`` order, without one-task windows."""
    from tillroll.functions.ranking import global_rank

    return global_rank(df, [F.asc(key)], rank_col=name).withColumn(name, F.col(name) - 1)


def _number_merges(merges: DataFrame, n: int) -> DataFrame:
    """Order merges by height (then round) and give the children their ids:
    a leaf, or n + step - 1 of the merge that last produced that cluster."""
    from tillroll.functions.ranking import global_rank

    ranked = global_rank(merges, [F.asc("height"), F.asc("round"), F.asc("a")], rank_col="step")
    ranked = cut_lineage(ranked.withColumn("node", F.lit(n) + F.col("step") - 1))
    # A surviving cluster keeps the smaller id "a"; its earlier merges are
    # few (at most one per round).
    prev_a = F.lag("node").over(Window.partitionBy("a").orderBy("round"))
    with_a = ranked.withColumn("_ca", F.coalesce(prev_a, F.col("a")))
    last_b = ranked.groupBy("a").agg(F.max_by("node", "round").alias("_nb")).withColumnRenamed("a", "b")
    out = with_a.join(last_b, "b", "left").withColumn("_cb", F.coalesce(F.col("_nb"), F.col("b")))
    return out.select(
        F.col("step").cast("bigint"),
        F.least("_ca", "_cb").cast("bigint").alias("left"),
        F.greatest("_ca", "_cb").cast("bigint").alias("right"),
        "height",
        F.col("size").cast("bigint"),
    ).orderBy("step")


def dendrogram_table(merges: DataFrame, leaves: int = 40) -> DataFrame:
    """The p - 1 highest merges, rank 1 the highest."""
    top = merges.orderBy(F.desc("step")).limit(leaves - 1)
    w = Window.orderBy(F.desc("step"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "height",
        "size",
        (F.row_number().over(w) + 1).cast("int").alias("clusters_below"),
    ).orderBy("rank")


def ward_assign(merges: DataFrame, points: DataFrame, id_col: str, k: int) -> DataFrame:
    """Cut the tree into k clusters; labels ordered by smallest id.

    Each node's ancestor below the cut is found by pointer jumping (log of
    the tree depth joins), never by walking the tree on the driver."""
    spark = points.sparkSession
    leaves = _dense_index(points.select(F.col(id_col).alias("_id")), "_id", "leaf")
    n = merges.count() + 1
    top_nodes = merges.where(F.col("step") > n - k).select((F.lit(n) + F.col("step") - 1).alias("node"))
    edges = merges.select((F.lit(n) + F.col("step") - 1).alias("parent"), F.inline(F.array(
        F.struct(F.col("left").alias("node")), F.struct(F.col("right").alias("node")))))
    # A node's pointer: its parent, unless the parent is cut away (then the
    # node roots a cluster and points to itself).
    ptr = edges.join(top_nodes.withColumnRenamed("node", "parent").withColumn("_cut", F.lit(True)), "parent", "left")
    ptr = ptr.select("node", F.when(F.col("_cut"), F.col("node")).otherwise(F.col("parent")).alias("up"))
    if k <= 1:
        ptr = edges.select("node", F.col("parent").alias("up"))
    ptr = cut_lineage(ptr)
    for _ in range(max(1, math.ceil(math.log2(max(n, 2)))) + 1):
        nxt = ptr.alias("p").join(ptr.alias("q"), F.col("p.up") == F.col("q.node"), "left").select(
            F.col("p.node").alias("node"), F.coalesce(F.col("q.up"), F.col("p.up")).alias("up")
        )
        ptr = cut_lineage(nxt)
    leaf_root = leaves.join(ptr.withColumnRenamed("node", "leaf"), "leaf", "left").select(
        "_id", F.coalesce("up", "leaf").alias("root")
    )
    order = leaf_root.groupBy("root").agg(F.min("_id").alias("_first"))
    labels = order.select("root", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("label"))
    return leaf_root.join(F.broadcast(labels), "root").select(F.col("_id").alias(id_col), "label")


# -- projection and descriptions ----------------------------------------------------


def pca_projection(points: DataFrame, feats, id_col: str, n: int = 2) -> DataFrame:
    """Coordinates on the leading principal components of the centred
    points, each component signed so its largest loading is positive, with
    the explained-variance ratios."""
    cols = list(feats)
    vecs = _vectors(points, cols)
    model = PCA(k=n, inputCol="features", outputCol="_pca").fit(vecs)
    pc = model.pc.toArray()
    ratios = list(model.explainedVariance.toArray())
    means = points.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    out = points.crossJoin(F.broadcast(means))
    exprs = {}
    for j in range(n):
        v = pc[:, j]
        sign = 1.0 if v[int(np.argmax(np.abs(v)))] >= 0 else -1.0
        exprs[f"pc{j + 1}"] = sum(
            (F.col(c) - F.col(f"_m_{c}")) * float(sign * v[i]) for i, c in enumerate(cols)
        )
    return out.select(
        id_col,
        *[e.alias(name) for name, e in exprs.items()],
        *[F.lit(float(ratios[j])).alias(f"ratio{j + 1}") for j in range(n)],
    )


def cluster_profile(df: DataFrame, label: str, cols) -> DataFrame:
    """Means of the unscaled features (2 dp), count and share (1 dp)."""
    per = df.groupBy(label).agg(
        *[F.round(F.avg(c), 2).alias(f"mean_{c}") for c in cols], F.count(F.lit(1)).alias("customers")
    )
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.crossJoin(total)
        .select(
            F.col(label).cast("int").alias("label"),
            *[f"mean_{c}" for c in cols],
            "customers",
            F.round(100.0 * F.col("customers") / F.col("_n"), 1).alias("share_pct"),
        )
        .orderBy("label")
    )


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    """ARI of two labelings from pair counts; 1 when the index equals its
    expectation's maximum."""

    def c2(x):
        return x.cast("double") * (x.cast("double") - 1) / 2

    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("nij"))
    ai = cells.groupBy(a).agg(F.sum("nij").alias("n"))
    bj = cells.groupBy(b).agg(F.sum("nij").alias("n"))
    i_sum = cells.agg(F.sum(c2(F.col("nij"))).alias("I"), F.sum("nij").alias("N"))
    a_sum = ai.agg(F.sum(c2(F.col("n"))).alias("A"))
    b_sum = bj.agg(F.sum(c2(F.col("n"))).alias("B"))
    t = i_sum.crossJoin(a_sum).crossJoin(b_sum)
    e = F.col("A") * F.col("B") / c2(F.col("N"))
    m = (F.col("A") + F.col("B")) / 2
    return t.select(F.when(m == e, 1.0).otherwise((F.col("I") - e) / (m - e)).alias("ari"))


def cluster_keywords(df: DataFrame, text: str = "description", label: str = "label", top_n: int = 15) -> DataFrame:
    """Most frequent upper-case tokens of each cluster's distinct texts,
    stop words removed; ties by token."""
    docs = df.where(F.col(text).isNotNull()).select(label, text).distinct()
    tokens = docs.select(label, F.explode(F.split(F.upper(F.col(text)), r"(?U)\s+")).alias("token"))
    tokens = tokens.where((F.col("token") != "") & ~F.col("token").isin(STOP_WORDS))
    counts = tokens.groupBy(label, "token").agg(F.count(F.lit(1)).alias("count"))
    # One window per cluster over its vocabulary, not over its lines.
    w = Window.partitionBy(label).orderBy(F.desc("count"), F.asc("token"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select(F.col(label).cast("int").alias("label"), "rank", "token", "count")
        .orderBy("label", "rank")
    )


def cluster_members(df: DataFrame, label: str, name: str) -> DataFrame:
    """Size and the sorted, comma-joined member names of each cluster.  Used
    for countries, whose number is bounded."""
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("size"), F.array_join(F.array_sort(F.collect_list(name)), ", ").alias("members"))
        .select(F.col(label).cast("int").alias("label"), "size", "members")
        .orderBy("label")
    )


def segment_labels(profile: DataFrame, names: DataFrame, entity: str = "customer", value: str = "mean_monetary") -> DataFrame:
    """Rank clusters by ``value`` (highest first) and attach the segment
    name of that rank for ``entity``."""
    w = Window.orderBy(F.desc(value), F.asc("label"))
    ranked = profile.select("label", F.row_number().over(w).cast("int").alias("rank"))
    named = names.where(F.col("entity") == entity).select("rank", "segment")
    return ranked.join(named, "rank", "left").select("label", "rank", "segment").orderBy("label")


def tier_profiles(table: DataFrame, label: str, feats, spend: str, names: DataFrame, entity: str) -> DataFrame:
    """Mean of each feature per cluster, with the cluster's size, share and
    name.  Clusters are ranked by their mean of ``spend``, ties by label."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in feats])
    means = table.select(F.col(label).alias("label"), F.inline(values)).groupBy("label", "feature").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("members")
    )
    # One row per cluster.
    whole = Window.partitionBy("feature")
    ranks = means.where(F.col("feature") == spend).select(
        "label",
        F.row_number().over(whole.orderBy(F.desc("mean"), "label")).alias("rank"),
        F.round(100.0 * F.col("members") / F.sum("members").over(whole), 1).alias("share_pct"),
    )
    named = names.where(F.col("entity") == entity).groupBy("rank").agg(F.min_by("segment", "segment_id").alias("segment"))
    return means.join(ranks, "label").join(named, "rank", "left").select(
        F.lit(entity).alias("entity"), "label", "feature", F.round("mean", 2).alias("mean"), "members", "share_pct", "rank", "segment"
    )
