"""Leading principal components of wide sparse matrices, without a genes x genes matrix.

A block of vectors is multiplied by the covariance again and again, combined to Chebyshev polynomials that
damp all but the leading directions, and rotated to the best approximations that it holds (Rayleigh-Ritz):

1. entries are packed into blocks of whole bins, the vectors into chunks of genes;
2. each block of entries meets the chunks of its sample and returns its share of the product, chunk by chunk;
3. the shares are added up per chunk, which also gives the inner products of the chunk's vectors;
4. only matrices sized by the number of vectors reach the driver, which works out rotations and polynomials.

A task holds one block of entries and the vectors of one sample, or the shares of one chunk.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.session import cut_lineage, release

_ENTRIES, _GENES = 500_000, 4096
#: How far a polynomial may magnify a direction before the vectors are made orthogonal again (less in the first rounds,
#: when the eigenvalues are hardly known), and its largest degree.
_GROWTH, _FIRST_GROWTH, _DEGREE = 1e7, 1e3, 30

_CHUNK = "sample string, chunk int, mean binary, before binary, now binary, inner binary"


def _matrix(cell: pa.Scalar, rows: int) -> np.ndarray:
    return np.frombuffer(cell.as_py()).reshape(rows, -1)


def _chunk(sample, chunk, mean: np.ndarray, before: np.ndarray, now: np.ndarray, others: list[np.ndarray]) -> pa.Table:
    """A chunk with the inner products of its vectors, followed by ``others``."""
    inner = np.concatenate([x.ravel() for x in (now @ now.T, *others)])
    parts = [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (mean, before, now, inner)]
    return pa.table([pa.array([sample]), pa.array([chunk], pa.int32()), *parts],
                    names=["sample", "chunk", "mean", "before", "now", "inner"])


def _pack(entries: DataFrame) -> DataFrame:
    """``sample, block, rows, genes, values``: entries of whole bins, about ``_ENTRIES`` per block."""
    parts = entries.groupBy("sample").agg(F.ceil(F.count("*") / _ENTRIES).alias("parts"))
    dealt = entries.join(F.broadcast(parts), "sample").withColumn("block", F.pmod(F.xxhash64("bin"), "parts").cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        rows = table["bin"].combine_chunks().dictionary_encode().indices.to_numpy()
        cells = [rows.astype(np.int32), table["gi"].to_numpy().astype(np.int32), table["d"].to_numpy().astype(float)]
        return pa.table([table["sample"][:1], table["block"][:1], *(pa.array([c.tobytes()], pa.binary()) for c in cells)],
                        names=["sample", "block", "rows", "genes", "values"])

    return cut_lineage(dealt.select("sample", "block", "bin", "gi", "d").groupBy("sample", "block").applyInArrow(
        pack, "sample string, block int, rows binary, genes binary, values binary"))


def _start(means: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Chunks of random vectors; ``means`` has ``sample, gi, mu`` for every gene."""

    def start(table: pa.Table) -> pa.Table:
        sample, chunk = table["sample"][0].as_py(), table["chunk"][0].as_py()
        now = np.random.default_rng(chunk).standard_normal((widths[sample], len(table)))
        return _chunk(sample, chunk, table.sort_by("gi")["mu"].to_numpy(), now, now, [])

    chunked = means.withColumn("chunk", F.floor(F.col("gi") / _GENES).cast("int"))
    return cut_lineage(chunked.groupBy("sample", "chunk").applyInArrow(start, _CHUNK))


def _product(blocks: DataFrame, chunks: DataFrame, bins: dict[str, int], steps: dict[str, dict]) -> DataFrame:
    """The next chunks.  A sample's step has ``turn``, a matrix its vectors are first multiplied by, or ``edge`` and ``fixed``.

    With ``turn``, the chunks get the turned vectors and their products with the covariance.  With ``edge``, they get
    the next Chebyshev polynomial that is small between 0 and ``edge``; the first vectors, which have the lengths
    ``fixed``, stay as they are and are kept out of the others.
    """
    ids = blocks.select("sample", "block").withColumn("blocks", F.count("*").over(Window.partitionBy("sample")))
    sent = chunks.select("sample", "chunk", "mean", "now").join(F.broadcast(ids), "sample").select(
        F.col("sample").alias("of_sample"), F.col("block").alias("of_block"), "blocks", "chunk", "mean", "now")

    def multiply(entries: pa.Table, vectors: pa.Table) -> pa.Table:
        sample, vectors = vectors["of_sample"][0].as_py(), vectors.sort_by("chunk")
        step, n = steps[sample], bins[sample]
        lengths = step.get("fixed", np.zeros(0))
        width, fixed = step["width"], len(lengths)
        mean = np.concatenate([np.frombuffer(m.as_py()) for m in vectors["mean"]])
        v = np.concatenate([_matrix(c, width) for c in vectors["now"]], axis=1)
        if "turn" in step:
            v = step["turn"] @ v
        known, v = v[:fixed] / lengths[:, None], v[fixed:]
        v = v - (v @ known.T) @ known
        rows, genes = (np.frombuffer(entries[c][0].as_py(), np.int32) for c in ("rows", "genes"))
        values = np.frombuffer(entries["values"][0].as_py())
        out = np.zeros((width, len(mean)))
        for i, x in enumerate(v):
            y = np.bincount(rows, values * x[genes])
            out[fixed + i] = np.bincount(genes, values * y[rows], len(mean))
        # every block takes its part of the correction for the means
        out[fixed:] -= np.outer(v @ mean, mean) * (n / vectors["blocks"][0].as_py())
        places = range(0, len(mean), _GENES)
        cells = [np.ascontiguousarray(out[:, at:at + _GENES] / max(n - 1, 1)).tobytes() for at in places]
        return pa.table({"sample": pa.repeat(sample, len(cells)), "chunk": pa.array(range(len(cells)), pa.int32()),
                         "share": pa.array(cells, pa.binary())})

    shares = blocks.groupBy("sample", "block").cogroup(sent.groupBy("of_sample", "of_block")).applyInArrow(
        multiply, "sample string, chunk int, share binary")

    def combine(chunk: pa.Table, shares: pa.Table) -> pa.Table:
        sample = chunk["sample"][0].as_py()
        step = steps[sample]
        width = step["width"]
        before, now = (_matrix(chunk[c][0], width) for c in ("before", "now"))
        product = reduce(np.add, (_matrix(s, width) for s in shares["share"]))
        mean = np.frombuffer(chunk["mean"][0].as_py())
        if "turn" in step:
            now = step["turn"] @ now
            return _chunk(sample, chunk["chunk"][0].as_py(), mean, now, product, [now @ now.T, now @ product.T])
        half = step["edge"] / 2
        after = 2 * (product - half * now) / half - before
        fixed = len(step["fixed"])
        after[:fixed] = now[:fixed]
        return _chunk(sample, chunk["chunk"][0].as_py(), mean, now, after, [])

    return cut_lineage(chunks.groupBy("sample", "chunk").cogroup(shares.groupBy("sample", "chunk")).applyInArrow(combine, _CHUNK))


def _rotate(chunks: DataFrame, turns: dict[str, tuple[np.ndarray, np.ndarray, float]]) -> DataFrame:
    """Chunks with vectors turned to the approximations found, the polynomial of degree 1, and squared residuals."""

    def rotate(chunk: pa.Table) -> pa.Table:
        sample = chunk["sample"][0].as_py()
        turn, values, edge = turns[sample]
        v, product = (turn @ _matrix(chunk[c][0], len(turn)) for c in ("before", "now"))
        rest = ((product - values[:, None] * v) ** 2).sum(axis=1)
        return _chunk(sample, chunk["chunk"][0].as_py(), np.frombuffer(chunk["mean"][0].as_py()), v, 2 * product / edge - v, [rest])

    return cut_lineage(chunks.groupBy("sample", "chunk").applyInArrow(rotate, _CHUNK))


def _inner(chunks: DataFrame) -> dict[str, np.ndarray]:
    """Sums of the inner products over the chunks of each sample."""
    sums: dict[str, np.ndarray] = {}
    # a few small matrices per chunk
    for sample, cell in chunks.select("sample", "inner").collect():
        sums[sample] = sums.get(sample, 0) + np.frombuffer(cell)
    return sums


def _inverse(lower: np.ndarray) -> np.ndarray:
    """The inverse of a lower triangular matrix, row by row."""
    inverse = np.eye(len(lower))
    for i, row in enumerate(lower):
        inverse[i] = (inverse[i] - row[:i] @ inverse[:i]) / row[i]
    return inverse


def _orthonormal(inner: np.ndarray, width: int) -> np.ndarray:
    """The matrix that makes vectors with these inner products orthonormal, in their order."""
    inner = inner[:width * width].reshape(width, width)
    size = np.sqrt(np.diag(inner))
    scaled = inner / np.outer(size, size) + 1e-14 * np.eye(width)
    return _inverse(np.linalg.cholesky(scaled)) / size


def leading_components(entries: DataFrame, means: DataFrame, bins: dict[str, int], genes: dict[str, int], n_comps: int,
                       tol: float = 1e-8, max_rounds: int = 200) -> tuple[dict[str, np.ndarray], DataFrame]:
    """Largest eigenvalues of each sample's covariance, and ``sample, component, gi, loading``.

    ``entries`` has ``sample, bin, gi, d``, the differences from each gene's value for zero; ``means`` has ``sample, gi,
    mu`` for every gene; ``bins`` and ``genes`` are the numbers of both per sample.  Raises ``RuntimeError`` if a
    residual is above ``tol`` times the largest eigenvalue after ``max_rounds`` rounds.
    """
    blocks = _pack(entries)
    widths = {s: min(genes[s], 4 * n_comps) for s in bins}
    chunks, values, found = _start(means, widths), {}, []

    def advance(steps: dict[str, dict]) -> None:
        nonlocal chunks
        after = _product(blocks, chunks, bins, steps)
        release(chunks)
        chunks = after

    for number in range(max_rounds):
        inner = _inner(chunks)
        advance({s: {"width": widths[s], "turn": _orthonormal(inner[s], widths[s])} for s in inner})
        turns = {}
        for s, both in _inner(chunks).items():
            gram, image = both.reshape(3, widths[s], widths[s])[1:]
            basis = _inverse(np.linalg.cholesky(gram))
            small = basis @ (image + image.T) @ basis.T / 2
            ritz, vectors = np.linalg.eigh(small)
            ritz, turn = ritz[::-1], vectors[:, ::-1].T @ basis
            turns[s] = turn, ritz, max(ritz[-1], 1e-6 * ritz[0], 1e-300)
        turned = _rotate(chunks, turns)
        release(chunks)
        chunks, steps, degree, done = turned, {}, _DEGREE, []
        growth = _FIRST_GROWTH if number < 3 else _GROWTH
        for s, rest in _inner(chunks).items():
            (_, ritz, edge), rest = turns[s], rest[widths[s] ** 2:]
            kept = min(n_comps, bins[s] - 1, genes[s])
            good = np.sqrt(rest[:kept]) <= tol * max(ritz[0], 0.0)
            if good.all():
                values[s] = ritz[:kept]
                done.append(s)
                continue
            fixed = int(good.argmin())
            reach = np.arccosh(max(2 * ritz[fixed] / edge - 1, 1 + 1e-9))
            degree = min(degree, max(1, int(np.log(2 * growth) / reach)))
            steps[s] = {"width": widths[s], "edge": edge, "fixed": 2 * ritz[:fixed] / edge - 1}
        if done:
            found.append(cut_lineage(_loadings(chunks.where(F.col("sample").isin(done)), widths, values)))
            blocks, chunks = (t.where(~F.col("sample").isin(done)) for t in (blocks, chunks))
        if not steps:
            return values, reduce(DataFrame.unionByName, found)
        for _ in range(degree - 1):
            advance(steps)
    raise RuntimeError(f"components of {len(steps)} samples have not converged after {max_rounds} rounds")


def _loadings(chunks: DataFrame, widths: dict[str, int], values: dict[str, np.ndarray]) -> DataFrame:
    def unfold(chunk: pa.Table) -> pa.Table:
        sample = chunk["sample"][0].as_py()
        v = _matrix(chunk["before"][0], widths[sample])[:len(values[sample])]
        component, gene = np.indices(v.shape, np.int32)
        return pa.table({"sample": pa.repeat(sample, v.size), "component": component.ravel(),
                         "gi": gene.ravel() + np.int32(chunk["chunk"][0].as_py() * _GENES), "loading": v.ravel()})

    return chunks.groupBy("sample", "chunk").applyInArrow(unfold, "sample string, component int, gi int, loading double")
