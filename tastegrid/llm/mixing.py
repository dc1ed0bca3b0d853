"""Source mixing to target weights, with support for documents that belong to multiple sources.

Documents are aggregated by source pattern (their combination of sources), and a minimum-cost flow
(see ``flow``) decides how many words each pattern allocates to each of its sources. The allocations
are consecutive ranges over repeated passes through the pattern's documents in a seeded order. Each
range ends at a hash threshold, so applying the mix does not shuffle or sort the documents.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tastegrid.llm.documents import WORD_PATTERN, doc_id, text, row_struct
from tastegrid.llm.flow import (
    SourcePattern,
    Source,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from tastegrid.settings import broadcast_bytes
from tastegrid.sources.storage import cut_lineage, create_local_table

# Estimated plan size for each source of a pattern, excluding the source names.
_ALLOCATION_ROW_BYTES = 64


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix.

    Attributes:
        sources: ``(source, source_size, target, routed)``. The routed word count falls short of
            the target only when overlapping sources compete for the same documents.
        documents: ``(doc_id, sources, size, drawn_for)``. ``drawn_for`` lists the source that each
            sampled copy of the document is attributed to.
        turns: The end boundary of each source's allocation, per ``sources`` pattern.
        seed: Random seed for the sampling order.
    """

    sources: DataFrame
    documents: DataFrame
    turns: DataFrame
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the rows it was built from, returning one row per sampled copy."""
        sampled = _sample_documents(
            docs.select(
                _source_pattern(docs), _seeded_sort_key(self.seed), row_struct()
            ),
            self.turns,
        )
        return sampled.select("row", explode("drawn_for")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of whole documents in which each source gets its weighted share of the words.

    A source's sampled word count differs from its routed count by at most half a document per
    allocation boundary. The mix does not depend on row order or partitioning. Rows with the same
    id and text are sampled together. A null or missing source is a separate source, and a text with
    no words has size 0. Raises ValueError if the distinct patterns exceed the broadcast limit.

    Args:
        docs: Documents with a ``source`` column holding a name or an array of names.
        weights: A mapping from source to weight, where missing sources default to 0; or a sequence
            of weights assigned round-robin to the sources in code point order, nulls last.
        budget: The size of the mix as a multiple of the total word count.
        max_repeats: Maximum number of copies of a document. Each target is capped at this multiple
            of its source's size, and the excess is redistributed to the other sources by weight.
        seed: Random seed for document sampling.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(budget, max_repeats, *weight_values) < 0:
        raise ValueError(
            "there must be weights, and no weight, budget or limit may be negative"
        )
    spark = docs.sparkSession
    word_count = regexp_count(text(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = cut_lineage(
        docs.select(
            doc_id(),
            _source_pattern(docs),
            word_count.alias("size"),
            _seeded_sort_key(seed),
        )
    )
    pattern_sizes = _collect_pattern_sizes(doc_sizes)
    source_sizes = Counter()
    for pattern, n_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, n_words))

    names = sorted(source_sizes, key=_nulls_last_key)
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    targets = allocate_capped_targets(
        {name: source_weights.get(name, 0) for name in names},
        {name: max_repeats * source_sizes[name] for name in names},
        budget * sum(pattern_sizes.values()),
    )
    quotas = {name: round(target) for name, target in targets.items()}
    flow = solve_min_cost_flow(pattern_sizes, quotas, max_repeats)
    allocations = _compute_allocations(doc_sizes, pattern_sizes, flow)
    source_stats = [
        (name, source_sizes[name], targets[name], flow[name].total()) for name in names
    ]
    return MixPlan(
        create_local_table(
            spark,
            source_stats,
            "source string, source_size long, target double, routed long",
        ),
        _sample_documents(doc_sizes, allocations).select(
            "doc_id", "sources", "size", "drawn_for"
        ),
        allocations,
        seed,
    )


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _source_pattern(docs: DataFrame) -> Column:
    is_array = isinstance(docs.schema["source"].dataType, ArrayType)
    names = (col("source") if is_array else array("source")).cast("array<string>")
    pattern = when(F.size(names) > 0, sort_array(array_distinct(names)))
    return pattern.otherwise(array(lit(None))).alias("sources")


def _seeded_sort_key(seed: int) -> Column:
    """Return a seeded hash in [0, 2^62) that defines the documents' sampling order."""
    return shiftrightunsigned(xxhash64(lit(seed), doc_id(), text()), 2).alias("order")


def _collect_pattern_sizes(doc_sizes: DataFrame) -> dict[SourcePattern, int]:
    patterns = cut_lineage(doc_sizes.groupBy("sources").agg(F.sum("size")))
    plan_bytes = F.size("sources") * (
        _ALLOCATION_ROW_BYTES + octet_length(concat_ws("", "sources"))
    )
    if (patterns.agg(F.sum(plan_bytes)).first()[0] or 0) > broadcast_bytes(
        doc_sizes.sparkSession
    ):
        raise ValueError(
            "the combinations of sources exceed the broadcast limit; group sources"
        )
    rows = sorted(
        patterns.collect(), key=lambda row: list(map(_nulls_last_key, row.sources))
    )
    return {tuple(sources): size for sources, size in rows}


def _compute_allocations(
    doc_sizes: DataFrame,
    pattern_sizes: Mapping[SourcePattern, int],
    flow: Mapping[Source, Counter[SourcePattern]],
) -> DataFrame:
    """Compute each allocation's end boundary: full ``passes`` plus a ``limit`` on the sort key.

    The limit is an exclusive upper bound, computed as a weighted quantile. The key range is split
    into about sqrt(N) buckets for N documents, and only buckets containing a boundary are sorted.
    """
    rows, allocated = [], Counter()
    for source, inflows in flow.items():
        for pattern, n_words in inflows.items():
            allocated[pattern] += n_words
            rows.append(
                (
                    len(rows),
                    pattern,
                    source,
                    *divmod(allocated[pattern], pattern_sizes[pattern]),
                )
            )
    schema = "turn int, sources array<string>, source string, passes int, rest long"
    allocations = create_local_table(doc_sizes.sparkSession, rows, schema)

    bucket_width = 2**62 // (1 + math.isqrt(doc_sizes.count()))
    doc_sizes = doc_sizes.withColumn("lot", expr(f"order div {bucket_width}"))
    total_size = F.sum("size").alias("size")
    running_total = F.sum("size").over
    buckets = doc_sizes.groupBy("sources", "lot").agg(total_size)
    buckets = buckets.withColumn(
        "end", running_total(Window.partitionBy("sources").orderBy("lot"))
    )
    boundary_buckets = buckets.join(broadcast(allocations), "sources").filter(
        "end - size <= rest AND rest < end"
    )
    boundary_buckets = boundary_buckets.selectExpr(
        "turn", "sources", "lot", "rest - (end - size) AS wanted"
    )

    candidates = doc_sizes.join(broadcast(boundary_buckets), ["sources", "lot"])
    candidates = candidates.groupBy("turn", "wanted", "order").agg(total_size)
    midpoint = (
        running_total(Window.partitionBy("turn").orderBy("order")) - col("size") / 2
    )
    threshold = expr(
        "coalesce(min(order) FILTER (WHERE middle >= wanted), max(order) + 1) AS limit"
    )
    thresholds = (
        candidates.withColumn("middle", midpoint).groupBy("turn").agg(threshold)
    )
    allocation = expr("struct(turn, source, passes, if(rest = 0, 0, limit) AS limit)")
    by_pattern = thresholds.join(broadcast(allocations), "turn").groupBy("sources")
    return cut_lineage(
        by_pattern.agg(sort_array(collect_list(allocation)).alias("turns"))
    )


def _sample_documents(df: DataFrame, allocations: DataFrame) -> DataFrame:
    def append_copies(acc: Column, allocation: Column) -> Column:
        total_copies = allocation["passes"] + (col("order") < allocation["limit"]).cast(
            "int"
        )
        return concat(
            acc, array_repeat(allocation["source"], total_copies - F.size(acc))
        )

    empty_array = array().cast("array<string>")
    drawn_for = coalesce(aggregate("turns", empty_array, append_copies), empty_array)
    return df.join(broadcast(allocations), "sources", "left").withColumn(
        "drawn_for", drawn_for
    )
