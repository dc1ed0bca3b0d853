"""Erase users from tables and remove their contribution to the item factors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tastegrid.model import Model
from tastegrid.operators.equations import build_normal_equations
from tastegrid.operators.least_squares import build_ridge_solver, solve
from tastegrid.operators.skew import lookup
from tastegrid.sources.storage import cut_lineage


class UserErasure:
    """A set of users to erase. Null, duplicate and unknown ids are ignored."""

    def __init__(self, users: DataFrame):
        self._users = cut_lineage(users.select("user_id").dropna().distinct())

    def erased(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to the erased users."""
        return lookup(df, self._users, "user_id", "left_semi").select(*df.columns)

    def remaining(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to erased users, including null ``user_id`` rows."""
        return lookup(df, self._users, "user_id", "left_anti").select(*df.columns)

    def revise_items(self, model: Model, ratings: DataFrame) -> DataFrame:
        """Recompute the items rated by erased users from the remaining users' stored factors.

        Args:
            model: Its user factors must be valid. Its item factors are only passed through.
            ratings: The valid ratings before the erasure.

        Returns:
            ``(item_id, n_erased, n_left, outcome, features)`` for every item that is in the model
            or has an erased rating. ``n_left`` counts ratings by remaining users who have a vector.
            Items with no erased ratings are "kept" unchanged. The others are "solved", or
            "removed" with a null vector if ``n_left`` is 0.
        """
        erased_counts = (
            self.erased(ratings).groupBy("item_id").agg(count("*").alias("n_erased"))
        )
        # The equations only include ratings whose user has a vector, which excludes erased users.
        remaining_factors = self.remaining(model.factors("user"))
        equations = build_normal_equations(
            ratings, remaining_factors, "item", model.params.width
        )
        items = (
            model.factors("item")
            .toDF("item_id", "stored")
            .join(erased_counts, "item_id", "full")
        )
        items = cut_lineage(
            items.join(equations, "item_id", "left").fillna(0, ["n_erased", "n"])
        )

        def with_outcome(df: DataFrame, outcome: str, features_expr: str) -> DataFrame:
            exprs = f"'{outcome}' AS outcome", f"{features_expr} AS features"
            return df.selectExpr("item_id", "n_erased", "n AS n_left", *exprs)

        solvable = items.filter("n_erased > 0 AND n > 0").drop("stored")
        return (
            with_outcome(
                solve(solvable, build_ridge_solver(model.params, "item")),
                "solved",
                "features",
            )
            .union(with_outcome(items.filter("n_erased = 0"), "kept", "stored"))
            .union(
                with_outcome(items.filter("n_erased > 0 AND n = 0"), "removed", "NULL")
            )
        )
