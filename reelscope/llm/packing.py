"""Pack documents into token sequences with a grouping genetic algorithm."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import parts_for, stored, table
from reelscope.llm.tokens import definition, encoder

#: Pieces that are packed together, about; islands of one block pack the same pieces.
BLOCK = 20_000
ISLANDS = 2
#: Times that islands evolve; between two, each sends its best packing to the next island.
EPOCHS = 2
GENERATIONS = 80
POPULATION = 8
#: Chance that a crossover also takes apart a bin that is not full.
LOOSENED = 0.7
#: Text bytes that a task encodes at once.
ENCODED = 1 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``ENCODED`` bytes of text each."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)], np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // ENCODED)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, close: int = 0, keep_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encoded documents, cut where they are longer than a sequence.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``.  Each document ends
    with the id ``close``.  One row per piece: ``id_col``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, with ``keep_ids``, ``ids`` (little-endian unsigned
    32-bit numbers).  All pieces of a long document but the first are full.
    """
    model = documents.sparkSession.sparkContext.broadcast(definition(tokenizer))
    kind = documents.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(model.value)
        for batch in (part for whole in batches for part in _slices(whole)):
            ids, sizes = codes.encode(batch.column(1))
            ends = np.cumsum(sizes)
            ids, sizes = np.insert(ids, ends, close).astype("<u4"), sizes + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = sizes - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            begin = (np.cumsum(sizes) - sizes)[row] + start
            octets = memoryview(ids).cast("B")
            spans = [octets[4 * b:4 * (b + n)] for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array([zlib.crc32(span) for span in spans], pa.int64())]
            names = [id_col, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array([bytes(span) for span in spans], pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return documents.select(id_col, text_col).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> list[int]:
    """Put ``items``, in this order, each into the bin with the least room that holds it, or a new one.

    Fills ``bins`` (the bin of every item) and returns the room left in each bin.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for b, left in enumerate(room):
        by_room[left].append(b)
    some = sum(1 << left for left, found in enumerate(by_room) if found)
    for item, length in zip(items.tolist(), lengths[items].tolist(), strict=True):
        fitting = some >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            b = by_room[left].pop()
            if not by_room[left]:
                some ^= 1 << left
        else:
            left, b = capacity, len(room)
            room.append(capacity)
        left -= length
        if not by_room[left]:
            some |= 1 << left
        by_room[left].append(b)
        bins[item], room[b] = b, left
    return room


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Lower is better: the bins used, then how unevenly they are filled."""
    fill = np.bincount(bins, lengths)
    return int((fill > 0).sum()), -float(((fill / capacity) ** 2).sum())


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject whole well-filled bins of ``giver`` into ``taker``.

    Bins of the taker that hold one of the injected documents are dissolved, as are
    most that are not full.  Their other documents are put back by best fit, the longest first.
    """
    fill, held = np.bincount(giver, lengths), np.bincount(taker, lengths)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[giver]
    dissolved = (held < capacity) & (rng.random(len(held)) < LOOSENED)
    dissolved[taker[injected]] = True
    displaced = np.flatnonzero(dissolved[taker] & ~injected)
    child = np.where(injected, giver + len(dissolved), taker)
    child[displaced] = -1
    placed = child >= 0
    names, child[placed] = np.unique(child[placed], return_inverse=True)
    room = (capacity - np.bincount(child[placed], lengths[placed], len(names))).astype(int).tolist()
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, room, capacity)
    return child


def evolve(lengths: np.ndarray, capacity: int, seeds: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """The best packing found from ``seeds`` and fresh ones: the bin of every item.

    Fresh packings take the items in random orders, so their bins differ; crossing them
    brings the number of bins down.
    """
    least = math.ceil(lengths.sum() / capacity)

    def packed(order: np.ndarray) -> np.ndarray:
        bins = np.zeros(len(lengths), np.int64)
        best_fit(lengths, order, bins, [], capacity)
        return bins

    def rated(bins: np.ndarray) -> tuple[tuple[int, float], np.ndarray]:
        return fitness(lengths, bins, capacity), bins

    people = [rated(bins) for bins in seeds]
    while len(people) < POPULATION:
        people.append(rated(packed(rng.permutation(len(lengths)))))
    for _ in range(GENERATIONS):
        people.sort(key=lambda p: p[0])
        if people[0][0][0] <= least:
            break
        giver, taker = rng.choice(len(people), 2, replace=False)
        people[-1] = min(people[-1], rated(crossover(lengths, people[giver][1], people[taker][1], capacity, rng)), key=lambda p: p[0])
    return min(people, key=lambda p: p[0])[1]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces are dealt into blocks of bounded size by a hash.  Several islands evolve a
    packing of each block and hand their best one on to the next island between
    epochs; the packing with the fewest sequences wins.  Sequences are gapless from
    offset 0.  Rows may repeat; each is placed.  Columns of ``pieces`` that have the name of a new
    one are replaced.  An empty table gives an empty result.
    """
    numbered = stored(pieces.drop("sequence_id", "offset").withColumn("_item", F.monotonically_increasing_id()), "pieces")
    blocks = parts_for(numbered.count(), BLOCK)
    islands = F.explode(F.array(*(F.lit(i) for i in range(ISLANDS)))).alias("island")
    state = numbered.select(F.pmod(F.xxhash64("_item"), F.lit(blocks)).alias("block"), islands, "_item",
                            F.col(length_col).alias("length"), F.lit(None).cast("long").alias("bin"), F.lit(0).alias("origin"))
    schema = "block long, island int, _item long, length long, bin long, offset long, used long"

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["origin", "_item"], kind="stable")
        own = rows[rows["origin"] == 0].reset_index(drop=True)
        lengths = own["length"].to_numpy(np.int64)
        seeds = [group["bin"].to_numpy(np.int64) for _, group in rows.groupby("origin") if group["bin"].notna().all()]
        bins = evolve(lengths, capacity, seeds, np.random.default_rng([int(key[0]), int(key[1]), len(seeds)]))
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        begin = ends - lengths[order]
        offset = np.empty(len(bins), np.int64)
        offset[order] = begin - np.maximum.accumulate(np.where(first, begin, 0))
        return own.assign(bin=bins, offset=offset, used=len(np.unique(bins)))[
            ["block", "island", "_item", "length", "bin", "offset", "used"]]

    for epoch in range(EPOCHS):
        elite = stored(state.groupBy("block", "island").applyInPandas(settle, schema), "packings")
        home = elite.select("block", "island", "_item", "length", "bin", F.lit(0).alias("origin"))
        state = home.unionByName(home.withColumn("island", (F.col("island") + 1) % ISLANDS).withColumn("origin", F.lit(1)))
    rated = elite.groupBy("block", "island").agg(F.first("used").alias("used"))
    best = rated.groupBy("block").agg(F.min_by("island", F.struct("used", "island")).alias("island"))
    placed = elite.join(best, ["block", "island"]).select(
        "_item", (F.col("block") * (1 << 32) + F.col("bin")).alias("sequence_id"), "offset")
    return numbered.join(placed, "_item").drop("_item")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, cut and pack whole documents: the columns of :func:`token_pieces` and :func:`pack`.

    A null or empty text is a piece of one token, the closing id.
    """
    return pack(token_pieces(documents, tokenizer, capacity, 0, keep_ids, id_col, text_col), capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, data_dir, "documents"), path)
