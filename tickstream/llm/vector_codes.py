"""Vectors compressed to short codes: the number of the nearest codebook entry for each part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.tables import stored
from tickstream.llm.vectors import lists, matrix, usable

ROWS = 2048
# Components are kept within this bound, so that squared distances fit into 64 bits.
BOUND = 1 << 27
# Up to here, sums of products are exact in double precision too, which is faster.
DOUBLE = 1 << 20


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every entry; all components are whole numbers."""
    small = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0)) <= DOUBLE
    rows, entries = (x.astype(np.float64 if small else np.int64) for x in (rows, entries))
    return ((rows**2).sum(1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(1)).astype(np.int64)


def assign(parts: np.ndarray, books: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Bring the nearest ``entry`` of each part, and its squared ``distance``, up to date in place.

    ``parts`` is rows x parts x components, ``books`` parts x entries x components, and ``moved``
    tells which entries differ from those of the last call. A part whose entry stayed fixed can
    only change to a moved one, so it is compared with those alone, by its stored distance. All
    other parts are compared with every entry. Equal distances go to the lower entry.
    """
    for p, (book, changed) in enumerate(zip(books, moved, strict=True)):
        again = changed[entry[:, p]]
        if again.any():
            found = squared_distances(parts[again, p], book)
            nearest = found.argmin(1)
            entry[again, p], distance[again, p] = nearest, found[np.arange(len(found)), nearest]
        rest, active = np.flatnonzero(~again), np.flatnonzero(changed)
        if len(rest) and len(active):
            found = squared_distances(parts[rest, p], book[active])
            nearest = found.argmin(1)
            least, nearest = found[np.arange(len(found)), nearest], active[nearest]
            better = (least < distance[rest, p]) | ((least == distance[rest, p]) & (nearest < entry[rest, p]))
            entry[rest[better], p], distance[rest[better], p] = nearest[better], least[better]


def _assign(books: np.ndarray, moved: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                vectors, entry, distance = (matrix(rows[c]).copy() for c in ("vector", "entry", "distance"))
                assign(vectors.reshape(len(vectors), len(books), -1), books, moved, entry, distance)
                yield rows.set_column(2, "entry", lists(entry)).set_column(3, "distance", lists(distance))
    return run


def _sums(parts: int, entries: int):
    """For each part and entry: how many rows have it, and the sum of each of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                vectors, entry = matrix(rows["vector"]).astype(np.int64), matrix(rows["entry"])
                counted = np.concatenate([vectors.reshape(len(vectors), parts, -1), np.ones((len(vectors), parts, 1), np.int64)], axis=2)
                if total is None:
                    total = np.zeros((parts, entries, counted.shape[2]), np.int64)
                np.add.at(total, (np.arange(parts), entry), counted)
        if total is not None:
            part, index, component = (x.ravel() for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, index, component, total.ravel())], names=["part", "entry", "component", "total"])
    return run


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry replaced by the mean of its parts, rounded down."""
    parts, entries, size = books.shape
    sums = (assigned.select("vector", "entry").mapInArrow(_sums(parts, entries), "part long, entry long, component long, total long")
            .groupBy("part", "entry", "component").agg(F.sum("total").alias("total")))
    # One number for each component of the codebooks and each entry, whatever the number of rows.
    found = sums.toArrow()
    total = np.zeros((parts, entries, size + 1), np.int64)
    total[tuple(found[c].to_numpy() for c in ("part", "entry", "component"))] = found["total"].to_numpy()
    count = total[:, :, size:]
    return np.where(count > 0, total[:, :, :size] // np.maximum(count, 1), books)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                   column: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, entry, distance`` and the ``keep`` columns of each vector, and the codebooks.

    A component ``x`` counts as ``floor(scale * x)``, and a vector is cut into equal consecutive
    ``parts``. Each part has a codebook, which starts with the parts of the vectors of least
    ``vec_id``. In each round the parts are assigned to their nearest entries, and each entry becomes
    the mean of its parts, rounded down. ``entry`` and ``distance`` then hold the nearest entry of
    each part and its squared distance. The codebooks are an array: parts x entries x components.

    All vectors have the same number of components, a multiple of ``parts``. Vectors that are null or
    empty, or hold a component that isn't a finite number, are left out. With fewer vectors than
    ``entries``, the codebooks are shorter. Rows that repeat an id count each time. Scaled components
    beyond 2^27 count as 2^27.
    """
    scaled = F.transform(column, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(BOUND)), F.lit(-BOUND)).cast("int"))
    rows = vectors.where(usable(F.col(column))).select("vec_id", scaled.alias("vector"), *[F.col(c).alias(f"_{c}") for c in keep])
    first = np.array([r.vector for r in rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()], np.int64)
    books = np.zeros((parts, 0, 0), np.int64) if not len(first) else first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    none = [F.array_repeat(F.lit(0).cast("long"), parts).alias(c) for c in ("entry", "distance")]
    assigned, moved = rows.select("vec_id", "vector", *none, *[f"_{c}" for c in keep]), np.ones(books.shape[:2], bool)
    for last in [False] * rounds + [True]:
        assigned = stored(assigned.mapInArrow(_assign(books, moved), assigned.schema))
        if not last and len(first):
            new = _means(assigned, books)
            moved, books = (new != books).any(2), new
    return assigned.select("vec_id", "entry", "distance", *[F.col(f"_{c}").alias(c) for c in keep]), books
