"""Incremental factor updates from the rating feed between full training runs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tastegrid.functions.ridge import packed_gram_size
from tastegrid.functions.vectors import build_vector, vector_row_bytes
from tastegrid.model import (
    PAIR_KEY,
    SIDES,
    AlsParams,
    Model,
    id_column,
    select_side,
    union_sides,
)
from tastegrid.operators.cleaning import deduplicate_events, filter_valid_ratings
from tastegrid.operators.equations import merge_equations, build_normal_equations
from tastegrid.operators.factors import init_factors, merge_factors
from tastegrid.operators.least_squares import build_ridge_solver, solve
from tastegrid.operators.scoring import prefilter_factors
from tastegrid.operators.skew import clustered_stream, fits_broadcast, lookup
from tastegrid.sources.buckets import write_bucketed, read_bucketed
from tastegrid.sources.storage import ScratchStore, Store
from tastegrid.sources.versions import Version, VersionStore
from tastegrid.streaming.sinks import (
    MergedTable,
    Trigger,
    merge_stream_into,
    for_each_batch,
)

_NORMAL_EQUATIONS_SCHEMA = "n long, gram array<double>, rhs array<double>"
_KEY_COLUMNS = ["side", "id"]


def stream_user_vectors(
    feed: DataFrame,
    item_factors: DataFrame,
    output: str,
    trigger: Trigger = None,
    params: AlsParams = AlsParams(),
) -> list[StreamingQuery]:
    """Maintain each user's vector as the exact least-squares solution over all their events.

    The state is the user's normal equations, whose size is independent of the number of ratings.
    Each micro-batch solves only for the users it contains. The equations are kept in Spark's state
    store if the item factors can be broadcast, and otherwise in a table so that each micro-batch's
    join can be salted.
    """
    spark, width = feed.sparkSession, params.width
    events = deduplicate_events(filter_valid_ratings(feed))
    vectors_table = user_vectors_table(spark, output)
    items = item_factors.select("item_id", "features")

    def upsert_user_vectors(equations: DataFrame, batch_id: int) -> None:
        user_vectors = solve(equations, build_ridge_solver(params, "user"))
        vectors_table.merge(
            user_vectors.selectExpr("user_id", "n AS n_ratings", "features"), batch_id
        )

    if fits_broadcast(items, vector_row_bytes(width)):
        # Cluster by user first, or each task shuffles per-user partial sums far larger than events.
        ratings = clustered_stream(events.select(*PAIR_KEY, "rating"), "user_id")
        equations = build_normal_equations(ratings, items, "user", width)
        return [for_each_batch(equations, upsert_user_vectors, output, trigger)]

    key_cols = ["user_id"]
    state_table = MergedTable(
        spark,
        f"{output}/equations",
        key_cols,
        f"user_id long, {_NORMAL_EQUATIONS_SCHEMA}",
        key_cols,
    )

    def update_equations(batch: DataFrame, batch_id: int, store: Store) -> DataFrame:
        batch_equations = build_normal_equations(
            batch, prefilter_factors(batch, items, width, store), "user", width
        )
        combined = batch_equations.unionByName(
            state_table.read(batch.select(key_cols).distinct())
        )
        merged_equations = store(merge_equations(combined, "user_id", width))
        upsert_user_vectors(merged_equations, batch_id)
        return merged_equations

    return [
        merge_stream_into(
            state_table,
            events.select(*PAIR_KEY, "rating"),
            update_equations,
            output,
            trigger,
        )
    ]


def user_vectors_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by :func:`stream_user_vectors`."""
    schema = "user_id long, n_ratings long, features array<double>"
    return MergedTable(spark, f"{output}/user_factors", ["user_id"], schema)


class OnlineModel:
    """A model whose user and item factors are updated incrementally from a rating feed.

    Each micro-batch runs one alternating least squares iteration on the ids it contains. Their
    normal equations accumulate across batches without decay, and regularization shrinks towards
    the base model's vector instead of zero. A new id is initialized with the mean vector of its
    side (user or item).

    The first run snapshots the base factors. The snapshot and the learned table are bucketed by id,
    so a micro-batch reads only the files that can contain its ids.

    Args:
        base_model: The model to start from. It is never modified.
        output: Directory for the learned factors and the streaming checkpoint.
        reg_strength: Weight of the penalty on the squared distance from the base vector.
    """

    def __init__(self, base_model: Model, output: str, reg_strength: float = 20.0):
        self._stored = base_model
        self._output = output
        self._stiffness = float(reg_strength)
        self._width = base_model.params.width
        self._spark = base_model.user_factors.sparkSession
        schema = (
            f"side string, id long, {_NORMAL_EQUATIONS_SCHEMA}, features array<double>"
        )
        self._learned = MergedTable(
            self._spark,
            f"{output}/learned",
            _KEY_COLUMNS,
            schema,
            found_by=_KEY_COLUMNS,
        )

    def start(self, feed: DataFrame, trigger: Trigger = None) -> list[StreamingQuery]:
        """Start online training, processing each feed event exactly once."""
        events = deduplicate_events(filter_valid_ratings(feed))
        id_cols = (col(key).cast("long") for key in PAIR_KEY)
        centred_ratings = events.select(
            *id_cols, (col("rating") - self._stored.mean).alias("rating")
        )
        return [
            merge_stream_into(
                self._learned, centred_ratings, self._learn, self._output, trigger
            )
        ]

    def current(self) -> Model:
        """Return the base model merged with the learned factors, with ``n_events`` per id."""
        learned_factors = self._learned.read().selectExpr(
            "side", "id", "features", "n AS n_events"
        )

        def get_current_factors(side: str) -> DataFrame:
            merged = merge_factors(
                self._stored.factors(side), select_side(learned_factors, side), side
            )
            return merged.drop("updated").fillna({"n_events": 0})

        return Model(
            *map(get_current_factors, SIDES), self._stored.params, self._stored.mean
        )

    @cached_property
    def _copy(self) -> Version:
        """Snapshot of the base factors, bucketed by id, with per-side mean vectors as metadata."""
        version_store = VersionStore(self._spark, f"{self._output}/stored")
        if version_store.last_number():
            return version_store.get()
        factors = union_sides(*map(self._stored.factors, SIDES))
        factors = factors.withColumn("id", col("id").cast("long"))
        means = factors.groupBy("side").agg(
            build_vector("avg(features[{j}])", self._width)
        )
        return write_bucketed(
            version_store,
            factors,
            _KEY_COLUMNS,
            {"means": dict(means.collect())},
            unique=True,
        )

    def _learn(
        self, batch: DataFrame, _batch_id: int, store: ScratchStore
    ) -> DataFrame:
        default_factors = store(
            union_sides(*(self._newcomers(batch, side) for side in SIDES))
        )
        previous_state = store.cache(self._state_before(default_factors))
        users, items = (select_side(previous_state, side) for side in SIDES)
        users = store.cache(self._step(batch, "user", users, items))
        return union_sides(users, store(self._step(batch, "item", items, users)))

    def _newcomers(self, batch: DataFrame, side: str) -> DataFrame:
        """Return the batch's distinct ids for one side, each with a default cold-start vector."""
        ids = batch.select(id_column(side)).distinct()
        means = self._copy.notes["means"]
        if side in means:
            return ids.withColumn("features", lit(means[side]))
        return init_factors(ids, side, self._stored.params)

    def _state_before(self, default_factors: DataFrame) -> DataFrame:
        """Load ``n``, ``gram``, ``rhs`` and ``features`` for the given ids, shuffling no others."""
        keys = default_factors.select(*_KEY_COLUMNS)
        (base_factors,) = read_bucketed([self._copy], keys)
        base_factors = lookup(base_factors, keys, _KEY_COLUMNS, "left_semi").toDF(
            *_KEY_COLUMNS, "stored"
        )
        priors = default_factors.join(base_factors, _KEY_COLUMNS, "left").select(
            *_KEY_COLUMNS, coalesce("stored", "features").alias("anchor")
        )
        prior_rhs = build_vector(f"{self._stiffness}D * anchor[{{j}}]", self._width)
        return priors.join(self._learned.read(keys), _KEY_COLUMNS, "left").select(
            *_KEY_COLUMNS,
            coalesce("n", lit(0)).alias("n"),
            coalesce(
                "gram", array_repeat(lit(0.0), packed_gram_size(self._width))
            ).alias("gram"),
            coalesce("rhs", prior_rhs).alias("rhs"),
            coalesce("features", "anchor").alias("features"),
        )

    def _step(
        self, batch: DataFrame, side: str, own: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        """Add the batch to one side's normal equations (``own``) and solve for its new factors."""
        key, width = id_column(side), self._width
        batch_equations = build_normal_equations(batch, fixed_factors, side, width)
        deltas = batch_equations.select(key, struct("n", "gram", "rhs").alias("added"))
        merged_equations = own.join(deltas, key).selectExpr(
            key,
            "n + added.n AS n",
            "zip_with(gram, added.gram, (a, b) -> a + b) AS gram",
            "zip_with(rhs, added.rhs, (a, b) -> a + b) AS rhs",
        )
        solver = build_ridge_solver(self._stored.params, side)
        solver = solver._replace(penalty=(self._stiffness,) * width, per_rating=False)
        return solve(merged_equations, solver, keep_sums=True).drop("explained")
