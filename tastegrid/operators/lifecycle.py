"""Model lifecycle: checkpointed training, warm starts and champion/challenger promotion."""

from dataclasses import asdict, replace
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from tastegrid.model import PAIR_KEY, SIDES, AlsParams, Model
from tastegrid.operators.als import Trial, fit_als, open_matrix
from tastegrid.operators.factors import merge_factors
from tastegrid.operators.metrics import error
from tastegrid.operators.scoring import predict
from tastegrid.sources.models import ModelRegistry, load_model_from_version, save_model
from tastegrid.sources.storage import scratch_space, create_local_table
from tastegrid.sources.versions import VersionStore


def fit_with_checkpoints(
    ratings: DataFrame,
    path: str,
    params: AlsParams = AlsParams(),
    stop_after: int | None = None,
) -> DataFrame:
    """Fit a model, checkpointing to ``path`` every iteration and resuming from any saved state.

    Factors, parameters and progress are committed as one atomic version, so a partially written
    iteration is ignored and a completed one is never repeated. Once training finishes, the latest
    version is the final model.

    Args:
        ratings: Valid ratings, which must be the same in every run.
        path: The checkpoint directory. A checkpoint with different parameters or a different
            rating count raises ValueError.
        params: The ALS hyperparameters.
        stop_after: Stop this run after the given iteration, for example to meet a time budget.

    Returns:
        The saved log of all runs so far: ``(iteration, run_no, mse)``.
    """
    spark = ratings.sparkSession
    versions = VersionStore(spark, path)
    log = []
    item_factors = None
    n_ratings = None
    if versions.last_number():
        checkpoint = versions.get()
        if (
            checkpoint.notes["params"] != asdict(params)
            or "log" not in checkpoint.notes
        ):
            raise ValueError(
                f"{path} holds another fit, with parameters {checkpoint.notes['params']}"
            )
        log = checkpoint.notes["log"]
        n_ratings = checkpoint.notes["n_ratings"]
        item_factors = load_model_from_version(checkpoint).item_factors
    n_completed, last_run, _ = log[-1] if log else (0, 0, None)
    end_iteration = (
        params.iterations if stop_after is None else min(stop_after, params.iterations)
    )
    if n_completed < end_iteration:
        with open_matrix(ratings, [Trial(params)]) as matrix:
            matrix.require_ratings()
            for state in islice(
                matrix.iterate(*matrix.start(item_factors, n_completed)),
                end_iteration - n_completed,
            ):
                totals = matrix.totals(state)
                if n_ratings not in (None, totals.n_ratings):
                    raise ValueError(f"{path} holds a fit of {n_ratings} other ratings")
                log.append((state.iteration, last_run + 1, totals.mse))
                save_model(
                    matrix.model(state), path, log=log, n_ratings=totals.n_ratings
                )
        log = versions.get().notes["log"]
    return create_local_table(spark, log, "iteration int, run_no int, mse double")


def warm_start(base_model: Model, ratings: DataFrame, iterations: int = 3) -> Model:
    """Continue training from a model's item factors. Ids without ratings keep their factors.

    Both factor tables of the result have an extra ``refitted`` column.
    """
    params = replace(base_model.params, iterations=iterations)
    centred = ratings.withColumn("rating", col("rating") - base_model.mean)
    fitted = fit_als(centred, params, start=base_model.item_factors, allow_empty=True)
    merged = (
        merge_factors(base_model.factors(side), fitted.factors(side), side)
        for side in SIDES
    )
    user_factors, item_factors = (
        df.withColumnRenamed("updated", "refitted") for df in merged
    )
    return Model(user_factors, item_factors, params, base_model.mean)


def promote_if_better(
    registry: ModelRegistry, challenger: Model, recent_ratings: DataFrame
) -> DataFrame:
    """Register a model and promote it if its MSE is strictly lower than the serving model's.

    Both models are evaluated on the subset of ``recent_ratings`` that both can score.

    Returns:
        One row: ``(n_compared, stored_mse, new_mse, promoted)``.
    """
    serving_version = registry.current_number()
    if serving_version is None:
        raise ValueError("the registry has no model in service to compare with")
    challenger_version = registry.add(challenger)
    with scratch_space() as materialize:
        # A salted join scans its input twice; materialize it to avoid repeating upstream shuffles.
        recent_ratings = materialize(recent_ratings.select(*PAIR_KEY, "rating"))
        serving_scored = predict(
            registry.load(serving_version), recent_ratings, "drop"
        ).withColumn("stored_error", error())
        both_scored = predict(
            registry.load(challenger_version),
            materialize(serving_scored.drop("prediction")),
            "drop",
        )
        mse_aggs = avg(col("stored_error") ** 2), avg(error() ** 2)
        n_compared, stored_mse, new_mse = both_scored.agg(count("*"), *mse_aggs).first()
    promoted = n_compared > 0 and new_mse < stored_mse
    if promoted:
        registry.promote(challenger_version, stored_mse=stored_mse, new_mse=new_mse)
    schema = "n_compared long, stored_mse double, new_mse double, promoted boolean"
    return create_local_table(
        recent_ratings.sparkSession,
        [(n_compared, stored_mse, new_mse, promoted)],
        schema,
    )
