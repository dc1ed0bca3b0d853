"""Pack pieces of tokenized documents into fixed-length training sequences.

Only a length histogram is collected to the driver. The resulting plan (see ``pack_plan``) maps
ranges of equal-length pieces to ranges of sequences, and each piece is positioned by its rank.
Pieces that would need too much padding are concatenated instead and split at sequence boundaries.
"""

import struct
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    sort_array,
    substr,
    when,
    xxhash64,
)

from tastegrid.llm.documents import row_struct
from tastegrid.llm.pack_plan import (
    Combination,
    drop_underfilled_sequences,
    plan_sequences,
)
from tastegrid.operators.skew import lookup, number_rows
from tastegrid.sources.storage import ScratchTable, cut_lineage, create_local_table

# Token ids are stored as unsigned 32-bit integers.
_ID_BYTES = 4


def pack_pieces(
    pieces: DataFrame,
    window: int = 2048,
    sizes: int = 256,
    depth: int = 3,
    seed: int = 42,
    max_padding: float = 0.005,
    summarize: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Every row, including duplicates, gets its own position. Empty input produces no sequences. A
    piece that must be split becomes two rows, each with its own ``start``, ``length`` and ``ids``.

    Args:
        pieces: DataFrame with ``doc_id``, ``start``, ``length`` (1 to ``window``) and that many
            token ``ids``. Other columns are passed through.
        window: Maximum number of tokens per sequence.
        sizes: Number of bins that lengths are rounded up into for the solver.
        depth: Maximum pieces per sequence in the solver.
        seed: Seed for ordering equal-length pieces, which determines the ones packed together.
        max_padding: Maximum padding, excluding the last sequence, as a fraction of all tokens.
            Pieces are split only to meet this limit.
        summarize: Transform applied to ``ids`` in the output. A checksum avoids shuffling them.
    """
    length_error = raise_error(f"found a piece that does not have 1 to {window} tokens")
    length = when(col("length").between(1, window), col("length")).otherwise(
        length_error
    )
    staged = ScratchTable(
        pieces.select(
            monotonically_increasing_id().alias("piece"),
            length.alias("length"),
            xxhash64(lit(seed), "doc_id", "start", "ids").alias("draw"),
            row_struct().dropFields("sequence_id", "offset").alias("row"),
        )
    ).rows
    histogram = np.zeros(window + 1, dtype=np.int64)
    for n_tokens, count in staged.groupBy("length").count().collect():
        histogram[n_tokens] = count

    plan, leftovers = drop_underfilled_sequences(
        plan_sequences(histogram, sizes, depth), window, max_padding
    )
    slots = _build_slots(pieces.sparkSession, plan, leftovers, window)
    positions = _assign_positions(staged.drop("row"), slots, window)
    rows = staged.select("piece", "row")
    summary = col("row").withField("ids", summarize(col("row.ids")))
    fits = col("offset") + col("length") <= window
    unsplit_df = rows.withColumn("row", summary).join(positions.filter(fits), "piece")
    split_df = _split_overflowing_pieces(
        lookup(rows, positions.filter(~fits), "piece", "inner"), window
    )
    packed = unsplit_df.select(split_df.columns).union(
        split_df.withColumn("row", summary)
    )
    return packed.select("row.*", "sequence_id", "offset")


def _build_slots(
    spark: SparkSession,
    plan: Counter[Combination],
    leftovers: Counter[int],
    window: int,
) -> DataFrame:
    """Build a lookup table with one rank range per length in each combination.

    Ranks in ``[first, end)`` are distributed round-robin over ``repeats`` sequences. ``origin`` is
    the global token offset of the first piece. Leftover pieces come last, as a single combination
    that spans many sequences. A plan has only a few combinations per length, regardless of the
    number of pieces.
    """
    layouts = [
        (Counter(combination), repeats) for combination, repeats in sorted(plan.items())
    ]
    rows, next_rank, n_sequences = [], Counter(), 0
    for length_counts, repeats in [*layouts, (leftovers, 1)]:
        origin = n_sequences * window
        for length, count in length_counts.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    origin,
                    repeats,
                )
            )
            next_rank[length] += count * repeats
            origin += count * length
        n_sequences += repeats
    return create_local_table(
        spark, rows, "length long, first long, end long, origin long, repeats long"
    )


def _assign_positions(pieces: DataFrame, slots: DataFrame, window: int) -> DataFrame:
    """Return each ``piece`` with its ``length`` and starting ``sequence_id`` and ``offset``."""
    ranked = number_rows(pieces, ["length"], ["draw", "piece"])
    slotted = ranked.join(broadcast(slots), "length").filter(
        "position BETWEEN first AND end - 1"
    )
    sequence_index = "(position - first) % repeats"
    slot_index = "(position - first) div repeats"
    global_offset = (
        f"(origin + ({sequence_index}) * {window} + ({slot_index}) * length)"
    )
    columns = (
        f"{global_offset} div {window} AS sequence_id",
        f"{global_offset} % {window} AS offset",
    )
    return cut_lineage(slotted.selectExpr("piece", "length", *columns))


def _split_overflowing_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Split each overflowing piece into a head that fits and a tail that starts the next sequence."""
    head_length = window - col("offset")
    current_sequence = col("sequence_id")

    def slice_piece(
        n_skipped: Column, length: Column, sequence_id: Column, offset: Column
    ) -> Column:
        ids = substr("row.ids", _ID_BYTES * n_skipped + 1, _ID_BYTES * length)
        row = col("row").withField("start", col("row.start") + n_skipped)
        row = row.withField("length", length).withField("ids", ids)
        return F.struct(
            row.alias("row"), sequence_id.alias("sequence_id"), offset.alias("offset")
        )

    head = slice_piece(lit(0), head_length, current_sequence, col("offset"))
    tail = slice_piece(
        head_length, col("length") - head_length, current_sequence + 1, lit(0)
    )
    return pieces.select(inline(array(head, tail)))


def assemble_sequences(
    packed: DataFrame, window: int = 2048, pad_id: int = 0, describe: Sequence[str] = ()
) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into training examples.

    Returns:
        A DataFrame with ``sequence_id``, ``n_tokens``, the start ``offsets`` of the pieces (for
        attention masks), and ``ids`` padded to ``window`` as little-endian unsigned 32-bit integers.
        If ``describe`` names columns, ``pieces`` holds their values per piece, in sequence order.
    """
    metadata = [F.struct(*describe).alias("about")] if describe else []
    piece = F.struct("offset", "length", "ids", *metadata)
    is_full = col("length") == window
    # A piece that fills a whole sequence needs no grouping, so it can skip the shuffle.
    full_pieces = packed.filter(is_full).select(
        "sequence_id", array(piece).alias("pieces")
    )
    short_pieces = (
        packed.filter(~is_full).repartition("sequence_id").groupBy("sequence_id")
    )
    sequences = full_pieces.union(short_pieces.agg(sort_array(collect_list(piece))))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        expr("aggregate(pieces.length, 0L, (total, n) -> total + n)").alias("n_tokens"),
        col("pieces.offset").alias("offsets"),
        rpad(ids, _ID_BYTES * window, lit(struct.pack("<I", pad_id))).alias("ids"),
        *([col("pieces.about").alias("pieces")] if describe else []),
    )
