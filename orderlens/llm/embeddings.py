"""Near-duplicate vectors within a label, by cosine over PCA-ordered dimensions.

Vectors are scaled to length one and rotated so that the dimensions of largest variance
come first. A product is then summed block by block of dimensions; what the rest can still
add is at most the product of the two suffix norms, so a pair is dropped as soon as its
cosine can no longer reach the threshold. Vectors are sorted along the first dimension and
cut into tiles of bounded size; tiles too far apart there are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.shared import materialize, read_table

#: Allowance for rounding when a pair is given up early.
SLACK = 1e-9


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can link: array<double> of length one.

    Left out are rows with a null id, label or vector, a null or non-finite component, and
    vectors without length.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return (
        embeddings.select(F.col("vec_id").cast("bigint"), "label", numbers.alias("vector"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .where(finite)
        .withColumn("largest", F.array_max(F.transform("vector", F.abs)))
        .where("largest > 0")
        # Dividing by the largest component first keeps the squares within range.
        .withColumn("vector", F.transform("vector", lambda x: x / F.col("largest")))
        .withColumn("length", length)
        .select(
            "vec_id",
            F.concat_ws("/", F.col("label").cast("string"), F.size("vector")).alias("label"),
            F.transform("vector", lambda x: x / F.col("length")).alias("vector"),
        )
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes as columns, largest variance first; shorter vectors count as ending in zeros.

    Every partition sums its products of components, so the driver gets a matrix of the
    vectors' dimension only. No vectors give an empty matrix.
    """
    sizes = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] is None:
        return np.zeros((0, 0))
    size = sizes[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch["vector"], size)
            total += x.T @ x
        yield pd.DataFrame({"row": np.arange(size), **{f"c{i}": total[:, i] for i in range(size)}})

    names = [f"c{i}" for i in range(size)]
    summed = (
        vectors.select("vector")
        .mapInPandas(products, "row int, " + ", ".join(f"{n} double" for n in names))
        .groupBy("row")
        .agg(*(F.sum(n).alias(n) for n in names))
        .orderBy("row")
        .toPandas()[names]
        .to_numpy()
    )
    return np.linalg.eigh(summed)[1][:, ::-1].copy()


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def close_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, block: int = 16
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers ``i, j`` and cosines of all pairs with ``x[i] @ y[j] >= threshold``.

    The leading ``block`` dimensions are multiplied for all pairs of the two tiles, the
    following ones only for pairs that the suffix norms still allow.
    """
    rest_x = np.sqrt(np.maximum(1 - np.square(x[:, :block]).sum(axis=1), 0))
    rest_y = np.sqrt(np.maximum(1 - np.square(y[:, :block]).sum(axis=1), 0))
    head = x[:, :block] @ y[:, :block].T
    i, j = np.nonzero(head + np.outer(rest_x, rest_y) >= threshold - SLACK)
    cosine = head[i, j]
    for start in range(block, x.shape[1], block):
        part = slice(start, start + block)
        cosine = cosine + np.einsum("ij,ij->i", x[i, part], y[j, part])
        after_x = np.sqrt(np.square(x[:, start + block :]).sum(axis=1))
        after_y = np.sqrt(np.square(y[:, start + block :]).sum(axis=1))
        alive = cosine + after_x[i] * after_y[j] >= threshold - SLACK
        i, j, cosine = i[alive], j[alive], cosine[alive]
    sure = cosine >= threshold
    return i[sure], j[sure], cosine[sure]


def joined_rows(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the smallest row that the links ``i, j`` connect it to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def embedding_links(vectors: DataFrame, threshold: float = 0.93, tile: int = 2048) -> DataFrame:
    """``vec_id, n_links, root``: partial results of every comparison of two tiles.

    ``vectors(vec_id, label, vector, copies)`` holds each vector of a label once. A pair of
    tiles is compared in one task and returns a row for each vector with a link there: the
    number of rows it links to, copies included, and a vector that it is connected to.
    """
    axes = principal_axes(vectors)
    size = len(axes)

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rotated = _matrix(batch["vector"], size) @ axes
            angle = np.arccos(np.clip(rotated[:, 0], -1, 1))
            yield batch[["vec_id", "label", "copies"]].assign(angle=angle, rotated=list(rotated))

    placed = materialize(
        vectors.select("vec_id", "label", "copies", "vector")
        .mapInPandas(rotate, "vec_id bigint, label string, copies bigint, angle double, rotated array<double>")
        .withColumn("cell", F.floor(F.col("angle") * 1024)),
        "rotated-vectors",
    )
    # A vector's place in its label's order of angles, from counts of narrow cells; within a
    # cell the order is by hash, so that one crowded cell makes many tiles.
    cells = placed.groupBy("label", "cell").count()
    before = F.sum("count").over(Window.partitionBy("label").orderBy("cell")) - F.col("count")
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("count"))
    tiled = materialize(
        placed.join(cells.withColumn("before", before), ["label", "cell"]).select(
            "vec_id", "label", "copies", "angle", "rotated", F.floor(place / tile).alias("tile")
        ),
        "tiled-vectors",
    )
    tiles = tiled.groupBy("label", "tile").agg(F.min("angle").alias("low"), F.max("angle").alias("high"))
    left = tiles.select("label", F.col("tile").alias("one"), F.col("high").alias("end"), F.col("low").alias("begin"))
    right = tiles.select("label", F.col("tile").alias("other"), "low", "high")
    reach = float(np.arccos(threshold)) + 1e-6
    pairs = left.join(right, "label").where(
        (F.col("one") <= F.col("other"))
        & (F.col("low") - F.col("end") <= reach)
        & (F.col("begin") - F.col("high") <= reach)
    )
    sent = pairs.select(
        "label", "one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("tile")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows["one"].iloc[0], rows["other"].iloc[0]
        rows = rows.sort_values("vec_id", ignore_index=True)
        x, copies = np.array(rows["rotated"].tolist()), rows["copies"].to_numpy(float)
        first = np.flatnonzero(rows["tile"] == one)
        second = np.flatnonzero(rows["tile"] == other)
        i, j, _ = close_pairs(x[first], x[second], threshold)
        i, j = first[i], second[j]
        if one == other:
            i, j = i[i != j], j[i != j]
            links = np.bincount(i, copies[j], len(rows))
        else:
            links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        ids = rows["vec_id"].to_numpy()
        out = pd.DataFrame({"vec_id": ids, "n_links": links.astype("int64"), "root": ids[joined_rows(len(ids), i, j)]})
        return out[out["n_links"] > 0]

    return (
        tiled.join(sent, ["label", "tile"])
        .select("label", "one", "other", "tile", "vec_id", "copies", "rotated")
        .groupBy("label", "one", "other")
        .applyInPandas(compare, "vec_id bigint, n_links bigint, root bigint")
    )


def embedding_groups(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings``.

    ``embeddings(vec_id, embedding, label)``: only vectors with equal labels and lengths are
    compared. Vectors that ``unit_vectors`` leaves out have no links. ``component_id`` is the
    smallest ``vec_id`` reachable by links, and ``kept`` marks that vector.
    """
    vectors = materialize(unit_vectors(embeddings), "unit-vectors")
    classes = materialize(
        vectors.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
        "vector-classes",
    )
    links = materialize(
        embedding_links(classes.withColumnRenamed("first", "vec_id"), threshold), "embedding-links"
    )
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = (
        links.groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
        .withColumnRenamed("vec_id", "first")
    )
    resolved = materialize(
        classes.join(found, "first", "left").select(
            "label",
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        ),
        "linked-classes",
    )
    linked = vectors.join(resolved, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (
        embeddings.select(F.col("vec_id").cast("bigint"))
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))
