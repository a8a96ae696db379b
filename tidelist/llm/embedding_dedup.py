"""Near-duplicate vectors by cosine, from int8 tile products with exact error bounds.

Vectors are dealt into blocks of bounded size, and every two blocks meet in one tile. Neighbouring blocks form a team, and one
task does all tiles of two teams; so a vector is sent once for each team, not for each block. In a tile, each unit vector is
rounded to int8 codes and one scale, and the length of what rounding took away is kept. The product of two
codes then differs from the true cosine by at most a known amount. Most pairs are thus surely below the threshold, or surely
above; only the others are computed again in double precision.

A tile returns a row per vector at most: how many links it has there, and the least vector it hangs together with. Links
themselves are never listed, so a large group of near copies costs no more than its vectors.

Defined results: null, zero and empty vectors, and those with null or non-finite components, link with nothing and are
kept. Vectors of other length do not link. Rows that share a key count as one vector whose links add up.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.llm.components import connected_components
from tidelist.plans.tables_io import materialize

BLOCK = 4096
TEAM_BYTES = 64 << 20  # what a task holds of one team
ROWS_AT_ONCE = 512
EXACT_SUM = 1 << 24
ROUNDING = 1e-6


def int8_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (whole numbers to 127, held as floats for fast products), scales, and lengths of the rounding errors."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    exact = np.float32 if unit.shape[1] * 127 * 127 < EXACT_SUM else np.float64
    return codes.astype(exact), scale, error


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``a`` and ``b`` have a cosine of ``threshold`` or more, as a matrix."""
    (qa, sa, ea), (qb, sb, eb) = int8_codes(a), int8_codes(b)
    out = np.zeros((len(a), len(b)), bool)
    for at in range(0, len(a), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        product = qa[part] @ qb.T
        least = max(0.0, threshold - ea[part].max() * (1 + eb.max()) - eb.max() - ROUNDING) / (sa[part].max() * sb.max())
        i, j = np.nonzero(product >= least)  # a coarse bound for the whole part
        cosine = product[i, j] * sa[at + i] * sb[j]
        bound = ea[at + i] * (1 + eb[j]) + eb[j] + ROUNDING
        sure = cosine >= threshold + bound
        doubt = np.flatnonzero(~sure & (cosine >= threshold - bound))
        for d in range(0, len(doubt), 1 << 16):
            some = doubt[d : d + (1 << 16)]
            sure[some] = np.einsum("nd,nd->n", a[at + i[some]], b[j[some]]) >= threshold
        out[at + i[sure], j[sure]] = True
    return out


def least_reached(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a tile, the least key each vector reaches through links of the tile."""
    rows, columns = rows.copy(), columns.copy()
    i, j = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    if len(i):
        near, most = links[np.ix_(i, j)], np.iinfo(np.int64).max
        while True:
            up = np.minimum(rows[i], np.where(near, columns[j], most).min(1))
            down = np.minimum(columns[j], np.where(near, up[:, None], most).min(0))
            if (up == rows[i]).all() and (down == columns[j]).all():
                break
            rows[i], columns[j] = up, down
    return rows, columns


def _tile(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        keys, blocks, teams = (table.column(c).to_numpy() for c in ("key", "block", "team"))
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), "<f8").reshape(len(keys), -1)
        rows = {b: np.flatnonzero(blocks == b) for b in np.unique(blocks)}
        team = {b: teams[r[0]] for b, r in rows.items()}
        alone = table.column("a")[0].as_py() == table.column("b")[0].as_py()
        sides = [(np.empty(0, np.int64),) * 3]
        for first, second in combinations_with_replacement(rows, 2):
            if not alone and team[first] == team[second]:
                continue  # done by the task that holds this team alone
            a, b = rows[first], rows[second]
            found = linked(unit[a], unit[b], threshold)
            if first == second:
                np.fill_diagonal(found, False)
            up, down = least_reached(found, keys[a], keys[b])
            for at, n, least in [(a, found.sum(1), up)] + ([] if first == second else [(b, found.sum(0), down)]):
                sides.append((keys[at[n > 0]], n[n > 0], least[n > 0]))
        key, n, least = (np.concatenate(x).astype(np.int64) for x in zip(*sides))
        return pa.table({"key": key, "n": n, "least": least})

    return links


def blocks_in_a_team(blocks: int, dims: int, cores: int) -> int:
    """As many as a task can hold, but few enough that all cores have tasks."""
    enough_teams = ceil(sqrt(4 * cores))
    return max(1, min(TEAM_BYTES // (BLOCK * dims * 8), ceil(blocks / enough_teams)))


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Per row: ``key``, ``n_links`` (other vectors with a cosine of ``threshold`` or more), ``component_id`` (the least key
    reachable through links, itself included) and ``kept`` (whether that is its own). Keys are whole numbers."""
    if not 0.1 <= threshold <= 1:
        raise ValueError("threshold must be 0.1 to 1")
    spark = table.sparkSession
    sound = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)

    @F.arrow_udf("binary")
    def unit(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            x = np.array(v.as_py(), np.float64)
            x /= np.abs(x).max()  # so that no square overflows or vanishes
            out.append((x / np.linalg.norm(x)).tobytes())
        return pa.array(out, pa.binary())

    units = materialize(spark, table.where(sound).select(F.col(key).cast("bigint").alias("key"), F.size(vector).alias("dims"), unit(vector).alias("unit"), F.rand(11).alias("deal")), "unit-vectors")
    size = units.agg(F.count(F.lit(1)).alias("n"), F.max("dims").alias("dims")).first()
    blocks = max(1, ceil(size["n"] / BLOCK))
    together = blocks_in_a_team(blocks, size["dims"] or 1, spark.sparkContext.defaultParallelism)
    dealt = units.select("key", "dims", "unit", F.least(F.floor(F.col("deal") * blocks), F.lit(blocks - 1)).cast("int").alias("block"))
    dealt = dealt.withColumn("team", F.floor(F.col("block") / together).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit((blocks - 1) // together)))
    met = dealt.withColumn("other", other).select("key", "unit", "block", "team", "dims", F.least("team", "other").alias("a"), F.greatest("team", "other").alias("b"))
    tiles = materialize(spark, met.groupBy("dims", "a", "b").applyInArrow(_tile(threshold), "key bigint, n bigint, least bigint"), "tile-links")
    counts = tiles.groupBy("key").agg(F.sum("n").alias("n"))
    groups = connected_components(tiles, "key", "least").withColumnRenamed("node", "key")
    own = table.select(F.col(key).cast("bigint").alias("key"))
    found = own.join(counts, "key", "left").join(groups, "key", "left")
    component = F.coalesce("component", "key")
    return found.select(F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
