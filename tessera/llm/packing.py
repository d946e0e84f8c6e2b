"""Pack token sequences into fixed windows by non-negative least squares.

Documents longer than the window are cut into full windows and a rest. Pieces are
counted by length. Combinations of up to three lengths that fill a window are
enumerated, and least squares finds how often to repeat each so that together
they use up the histogram. The repeat counts are rounded down; what remains is
packed greedily, longest piece first, still by counts. Where that leaves windows
with much room, their pieces are laid end to end instead and cut where a window
ends, if this takes fewer windows. The plan thus depends on
the histogram alone, whose size is fixed; pieces then find their place in it by
their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.tokenize import tokenizer_file, word_tokenizer
from tessera.operators.sequence import with_position
from tessera.session import materialize
from tessera.sources.tables import read_table

WINDOW = 4096
#: Lengths are counted in classes of so many tokens and packed as the longest of their class.
CLASS_TOKENS = 4
#: Pieces are cut at multiples of so many tokens, for which checksums are kept.
CUT_TOKENS = 64
SOLVER_STEPS = 300
TEXTS_AT_ONCE = 256


def combinations(n: int) -> np.ndarray:
    """All ways to write ``n`` as a sum of up to three positive classes, largest first; 0 pads."""
    triples = [(a, b, n - a - b) for a in range(-(-n // 3), n + 1) for b in range(-(-(n - a) // 2), min(a, n - a) + 1)]
    return np.array([t for t in triples if t[2] <= t[1]])


def solve_repeats(histogram: np.ndarray, strategies: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose pieces come closest to ``histogram`` (by
    class; entry 0 unused) in least squares, by accelerated projected gradient
    steps. Longer classes weigh more, as they are harder to place later."""
    weight = np.arange(len(histogram)) / len(histogram)
    weight[0] = 0
    goal = histogram * weight

    def used(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(strategies[:, k], x, len(histogram)) for k in range(3)) * weight

    def back(r: np.ndarray) -> np.ndarray:
        r = r * weight
        return r[strategies].sum(axis=1)

    v = np.ones(len(strategies))
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = back(used(v))
        v /= np.linalg.norm(v)
    step = 1 / (1.05 * np.linalg.norm(back(used(v))))
    x = y = np.zeros(len(strategies))
    t = 1.0
    for _ in range(SOLVER_STEPS):
        ahead = np.maximum(0, y - step * back(used(y) - goal))
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = ahead + (t - 1) / t_next * (ahead - x), ahead, t_next
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Place every piece of ``histogram`` (pieces by class, in a window of
    ``len(histogram) - 1`` classes). Rows (class, first rank, repeats, first window,
    slot): the pieces of the class from that rank on go one each to the windows."""
    n = len(histogram) - 1
    left, rank, plan, windows = histogram.astype(np.int64).copy(), np.zeros(n + 1, np.int64), [], 0

    def place(pieces: list[int], repeats: int) -> None:
        nonlocal windows
        for slot, c in enumerate(pieces):
            plan.append((c, int(rank[c]), repeats, windows, slot))
            rank[c] += repeats
            left[c] -= repeats
        windows += repeats

    if left.sum():
        strategies = combinations(n)
        repeats = np.floor(solve_repeats(histogram, strategies) + 1e-6).astype(np.int64)
        for k in np.flatnonzero(repeats)[np.argsort(-repeats[repeats > 0], kind="stable")]:
            pieces = [int(c) for c in strategies[k] if c]
            times = min(int(repeats[k]), *(int(left[c]) // pieces.count(c) for c in pieces))
            if times:
                place(pieces, times)
    while left.any():
        gap, pieces, taken = n, [], np.zeros(n + 1, np.int64)
        while gap and len(fits := np.flatnonzero(left[:gap + 1] > taken[:gap + 1])):
            c = int(fits[-1])
            more = min(gap // c, int(left[c] - taken[c]))
            pieces += [c] * more
            taken[c] += more
            gap -= c * more
        place(pieces, int((left[taken > 0] // taken[taken > 0]).min()))
    return plan


def lay_end_to_end(plan: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Choose the windows of ``plan`` (rows of :func:`plan_windows`) whose pieces
    take the fewest windows of ``room`` classes when laid end to end. Returns the
    plan with the other windows numbered anew, and for each row where its first
    piece begins, in classes from the start of window 0, or -1 if it isn't laid so."""
    if not len(plan):
        return plan, np.zeros(0, np.int64)
    _, block = np.unique(plan[:, 3], return_inverse=True)
    repeats = np.zeros(block.max() + 1, np.int64)
    repeats[block] = plan[:, 2]
    sizes = cut_size(plan[:, 0]) * plan[:, 2]
    emptiest = np.argsort(np.bincount(block, plan[:, 0]), kind="stable")
    laid = np.cumsum(np.bincount(block, sizes)[emptiest].astype(np.int64))
    saved = np.cumsum(repeats[emptiest]) + -laid // room
    chosen = np.isin(block, emptiest[:saved.argmax() + 1]) & (saved.max() > 0)
    whole = repeats.copy()
    whole[block[chosen]] = 0
    plan = plan.copy()
    plan[:, 3] = (np.cumsum(whole) - whole)[block]
    sizes[~chosen] = 0
    return plan, np.where(chosen, whole.sum() * room + np.cumsum(sizes) - sizes, -1)


def cut_size(classes: np.ndarray) -> np.ndarray:
    """Classes rounded up to where a piece may be cut."""
    unit = CUT_TOKENS // CLASS_TOKENS
    return -(-classes // unit) * unit


def pack(pieces: DataFrame, length_col: str, order: list[str], window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` of 1 to ``window`` tokens.
    A piece that is cut gives two rows, each with its own length; ``begin`` is the
    number of the piece's tokens before the row's, a multiple of ``CUT_TOKENS``.
    ``order`` decides which of equally long pieces comes first. An empty table
    gives an empty result."""
    n = -(-window // CLASS_TOKENS)
    classed = materialize(pieces.withColumn("_class", F.ceil(F.col(length_col) / CLASS_TOKENS).cast("int")), "pieces")
    histogram = np.zeros(n + 1, np.int64)
    for c, count in classed.groupBy("_class").count().collect():
        histogram[c] = count
    room = window // CUT_TOKENS * CUT_TOKENS // CLASS_TOKENS
    plan = np.array(plan_windows(histogram), np.int64).reshape(-1, 5)
    plan, laid = lay_end_to_end(plan, room) if room else (plan, np.full(len(plan), -1))
    first = np.concatenate([[0], np.cumsum(histogram)])
    begins = first[plan[:, 0]] + plan[:, 1]  # as a position among all pieces in class order
    by_begin = np.argsort(begins, kind="stable")
    begins, plan, laid = begins[by_begin], plan[by_begin], laid[by_begin]

    @F.pandas_udf("sequence_id long, slot int, head long")
    def placed(position: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(begins, position.to_numpy(np.int64), side="right") - 1
        nth, size = position.to_numpy(np.int64) - begins[at], cut_size(plan[at, 0])
        sequence, slot, head = plan[at, 3] + nth, plan[at, 4], np.zeros(len(at), np.int64)
        if (end_to_end := laid[at] >= 0).any():
            found, within = np.divmod(laid[at] + nth * size, room)
            sequence, slot = np.where(end_to_end, found, sequence), np.where(end_to_end, within, slot)
            head = np.where(end_to_end & (within + size > room), (room - within) * CLASS_TOKENS, 0)
        return pd.DataFrame({"sequence_id": sequence, "slot": slot.astype(np.int32), "head": head})

    def part(begin: Column, length: Column, sequence: Column, slot: Column) -> Column:
        return F.struct(begin.cast("long").alias("begin"), length.cast("long").alias("_length"),
                        sequence.alias("sequence_id"), slot.cast("int").alias("_slot"))

    length, head, sequence, slot = F.col(length_col), F.col("_at.head"), F.col("_at.sequence_id"), F.col("_at.slot")
    parts = F.when(head > 0, F.array(part(F.lit(0), head, sequence, slot), part(head, length - head, sequence + 1, F.lit(0)))
                   ).otherwise(F.array(part(F.lit(0), length, sequence, slot)))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (with_position(classed, ["_class", *order], "_position").withColumn("_at", placed("_position"))
            .select("*", F.inline(parts)).withColumn(length_col, F.col("_length"))
            .withColumn("offset", F.coalesce(F.sum(length_col).over(before), F.lit(0)).cast("long"))
            .drop("_at", "_slot", "_class", "_position", "_length"))


def checksums(ids: bytes) -> list[int]:
    """CRC-32 of the first ``CUT_TOKENS`` ids, of twice as many and so on, and of all at last."""
    found, crc = [], 0
    for at in range(0, len(ids), 4 * CUT_TOKENS):
        crc = zlib.crc32(ids[at:at + 4 * CUT_TOKENS], crc)
        found.append(crc)
    return found


def checksum_after(head: int, whole: int, length: int) -> int:
    """CRC-32 of the last ``length`` ids, from those of the ids before them and of all."""
    zeros = bytes(4 * length)
    return whole ^ zlib.crc32(zeros, head) ^ zlib.crc32(zeros)


def tokenized_pieces(docs: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Cut every document's tokens (the end id last) into windows and a rest:
    doc_id, start, length, :func:`checksums` of the piece's ids, tokens of the document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                rows = [(doc_id, start // 4, min(len(ids) - start, 4 * window) // 4, checksums(ids[start:start + 4 * window]), len(ids) // 4)
                        for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()))
                        for start in range(0, len(ids), 4 * window)]
                kinds = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                                 ["doc_id", "start", "length", "checksums", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, start long, length long, checksums array<long>, doc_tokens long"))


def pack_texts(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed sequences. Null texts
    count as empty and hold the end id only; repeated rows are packed each."""
    pieces = tokenized_pieces(docs, tokenizer_file(tokenizer, tokenizer_dir))
    upto = lambda tokens: F.try_element_at("checksums", F.ceil(tokens / CUT_TOKENS).cast("int"))

    @F.pandas_udf("long")
    def own_checksum(head: pd.Series, whole: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([w if h < 0 else checksum_after(h, w, n) for h, w, n in zip(head.tolist(), whole.tolist(), length.tolist())], dtype="int64")

    begin, length = F.col("begin"), F.col("length")
    head = F.when(begin > 0, upto(F.greatest(begin, F.lit(1)))).otherwise(F.lit(-1))
    return pack(pieces, "length", ["doc_id", "start"]).select(
        "doc_id", (F.col("start") + begin).alias("start"), "length", own_checksum(head, upto(begin + length), length).alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"))
