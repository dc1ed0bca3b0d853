"""Single-machine, brute-force reference implementations of jobs that cannot be expressed in SQL.

Functions named after a job take a ``DataFolder`` and return the job's expected rows.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pandas as pd

from tests.support.data import DataFolder

Vectors = dict[int, np.ndarray]
SPLITS = ("train", "validation", "test")


def hash_init_vector(side: str, key: int, rank: int = 10) -> np.ndarray:
    digests = (
        hashlib.md5(f"42:{side}:{key}:{j}".encode()).hexdigest() for j in range(rank)
    )
    return np.array([int(digest[:8], 16) / 2**32 for digest in digests])


def rating_triples(ratings: pd.DataFrame):
    return zip(
        ratings.user_id.tolist(), ratings.item_id.tolist(), ratings.rating.tolist()
    )


def group_ratings(
    ratings: pd.DataFrame, side: str, known_ids=None
) -> dict[int, list[tuple[int, float]]]:
    grouped = defaultdict(list)
    for user, item, rating in rating_triples(ratings):
        key, other_id = (user, item) if side == "user" else (item, user)
        if known_ids is None or other_id in known_ids:
            grouped[key].append((other_id, rating))
    return grouped


def als_half_step(
    grouped_ratings, fixed_factors: Vectors, reg: float = 0.01, weighted: bool = False
) -> Vectors:
    factors = {}
    for key, entries in grouped_ratings.items():
        x = np.array([fixed_factors[other_id] for other_id, _ in entries])
        penalty = reg * (len(x) if weighted else 1) * np.eye(x.shape[1])
        factors[key] = np.linalg.solve(
            x.T @ x + penalty, x.T @ [rating for _, rating in entries]
        )
    return factors


def iterations(ratings, rank=10, reg=0.01, weighted=False, start=None):
    by_user = group_ratings(ratings, "user")
    by_item = group_ratings(ratings, "item")
    items = {
        item: (start or {}).get(item, hash_init_vector("item", item, rank))
        for item in by_item
    }
    while True:
        users = als_half_step(by_user, items, reg, weighted)
        items = als_half_step(by_item, users, reg, weighted)
        yield users, items


def fit(ratings, count=10, **options) -> tuple[Vectors, Vectors]:
    return next(islice(iterations(ratings, **options), count - 1, None))


def squared_errors(ratings, users: Vectors, items: Vectors) -> list[float]:
    scorable = (
        (u, i, r) for u, i, r in rating_triples(ratings) if u in users and i in items
    )
    return [
        (rating - users[user] @ items[item]) ** 2 for user, item, rating in scorable
    ]


def mean(values) -> float | None:
    return float(np.mean(values)) if len(values) else None


def split(ratings, name: str) -> pd.DataFrame:
    return ratings[np.digitize(np.fmod(ratings.ts, 10), [6, 8]) == SPLITS.index(name)]


def stack_factors(users: Vectors, items: Vectors) -> list[tuple]:
    return [("user", *row) for row in users.items()] + [
        ("item", *row) for row in items.items()
    ]


def parse_file_ratings(data: DataFolder) -> pd.DataFrame:
    integer = " *([+-]?[0-9]+) *"
    decimal = r" *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *"
    line_pattern = re.compile(
        f"{integer},{integer},{decimal},{integer}(?:,.*)?", re.ASCII
    )
    matches = filter(
        None,
        (line_pattern.fullmatch(row["raw_line"]) for row in data.rows("rating_lines")),
    )
    rows = [
        (int(u), int(i), float(r), int(t))
        for u, i, r, t in map(re.Match.groups, matches)
    ]
    rows = [row for row in rows if all(-(2**63) <= value < 2**63 for value in row)]
    df = pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "ts"])
    return df.astype({"user_id": "int64", "ts": "int64"})


def joined_pairs(ratings) -> list[tuple]:
    """Fit a model and join ratings to predictions on (user, item), including duplicate-key fan-out."""
    users, items = fit(ratings)
    pair_counts = Counter((user, item) for user, item, _ in rating_triples(ratings))
    rows = (
        (u, i, rating, float(users[u] @ items[i]))
        for u, i, rating in rating_triples(ratings)
    )
    return [row for row in rows for _ in range(pair_counts[row[:2]])]


def pair_mse(pairs) -> float | None:
    return mean([(rating - prediction) ** 2 for *_, rating, prediction in pairs])


def training_report(ratings) -> list[tuple]:
    pairs = joined_pairs(ratings)
    per_row_mse = mean(squared_errors(ratings, *fit(ratings)))
    return [
        (len(ratings), len(pairs), pair_mse(pairs), pair_mse(pairs) ** 0.5, per_row_mse)
    ]


def train_and_report_error(data):
    return training_report(parse_file_ratings(data))


def fit_and_evaluate(data):
    return training_report(data.ratings)


def train_and_save_predictions(data):
    return joined_pairs(parse_file_ratings(data))


def train_count_and_preview(data):
    pairs = joined_pairs(parse_file_ratings(data))
    summary = len(data.rows("rating_lines")), pair_mse(pairs)
    return [(*row, *summary) for row in sorted(pairs)[:100]]


def train_with_holdout(data):
    ratings = parse_file_ratings(data)
    model = fit(split(ratings, "train"))
    for name in SPLITS:
        errors = squared_errors(split(ratings, name), *model)
        if len(split(ratings, name)):
            mse = mean(errors)
            yield name, len(split(ratings, name)), len(errors), mse, mse and mse**0.5


def train_on_each_subset(data):
    ratings = parse_file_ratings(data)
    for tier in range(1, 6):
        subset = ratings[ratings.user_id <= ratings.user_id.max() * (tier / 5.0)]
        if len(subset):
            sizes = len(subset), subset.user_id.nunique(), subset.item_id.nunique()
            yield tier, *sizes, pair_mse(joined_pairs(subset))


def fit_and_save_model(data):
    return stack_factors(*fit(data.ratings))


def fit_als(data):
    return stack_factors(*fit(parse_file_ratings(data)))


def resume_fit_after_stop(data):
    for iteration, model in zip(range(1, 11), iterations(data.ratings)):
        yield iteration, 1 if iteration <= 4 else 2, mean(
            squared_errors(data.ratings, *model)
        )


def fit_until_converged(data):
    previous_loss = math.inf
    for iteration, model in zip(
        range(1, 31) if len(data.ratings) else (), iterations(data.ratings)
    ):
        errors = squared_errors(data.ratings, *model)
        loss = sum(errors) + 0.01 * sum(
            vector @ vector for *_, vector in stack_factors(*model)
        )
        yield iteration, mean(errors), loss
        if loss > 0.98 * previous_loss:
            return
        previous_loss = loss


def fit_with_early_stopping(data):
    subsets = [split(data.ratings, name) for name in SPLITS[:2]]
    rows = []
    for iteration, model in zip(range(1, 11), iterations(subsets[0], reg=0.1)):
        rows.append(
            (iteration, *(mean(squared_errors(subset, *model)) for subset in subsets))
        )
        if iteration > 1 and rows[-1][2] is not None and rows[-1][2] >= rows[-2][2]:
            break
    best = min(rows, key=lambda row: row[2] or 0)
    return [(*row, row is best) for row in rows]


def grid_errors(ratings) -> list[tuple]:
    """Return each hyperparameter combination with its squared validation and test errors."""
    rows = []
    for index, (rank, reg, n_iterations) in enumerate(
        product((8, 10), (0.1, 0.01), (7, 10))
    ):
        model = fit(split(ratings, "train"), n_iterations, rank=rank, reg=reg)
        errors = (squared_errors(split(ratings, name), *model) for name in SPLITS[1:])
        rows.append(((index, rank, reg, n_iterations), *errors))
    return rows


def grid_search(data):
    return [
        (*params, len(errors), mean(errors))
        for params, errors, _ in grid_errors(data.ratings)
    ]


def select_best_model(data):
    rows = [
        (*params, mean(val_errors), mean(test_errors))
        for params, val_errors, test_errors in grid_errors(data.ratings)
    ]
    return [min(rows, key=lambda row: row[4] or 0)]


def best_params(data):
    grid = grid_errors(parse_file_ratings(data))
    rows = [(*params, len(errors), mean(errors)) for params, errors, _ in grid]
    return [min(rows, key=lambda row: row[5] or 0)]


def cross_validate(data):
    for fold in range(5):
        is_holdout = np.abs(np.fmod(data.ratings.ts, 10)) // 2 == fold
        errors = squared_errors(
            data.ratings[is_holdout], *fit(data.ratings[~is_holdout])
        )
        yield fold, (~is_holdout).sum(), is_holdout.sum(), len(errors), mean(errors)


def fit_weighted_lambda(data):
    for penalty in ("plain", "weighted"):
        model = fit(
            split(data.ratings, "train"), reg=0.1, weighted=penalty == "weighted"
        )
        for name in SPLITS:
            errors = squared_errors(split(data.ratings, name), *model)
            if len(split(data.ratings, name)):
                yield penalty, name, len(errors), mean(errors)


def fit_implicit_als(ratings, count=10, rank=10) -> tuple[Vectors, Vectors]:
    interactions = pd.crosstab(ratings.user_id, ratings.item_id)

    def solve_rows(counts, x):
        systems = ((x.T * (1 + 10 * m), m > 0) for m in counts)
        return np.array(
            [np.linalg.solve(w @ x + 0.01 * np.eye(rank), w @ t) for w, t in systems]
        )

    items = np.array(
        [hash_init_vector("item", item, rank) for item in interactions.columns]
    )
    for _ in range(count):
        users = solve_rows(interactions.to_numpy(), items)
        items = solve_rows(interactions.to_numpy().T, users)
    return dict(zip(interactions.index, users)), dict(zip(interactions.columns, items))


def fit_implicit_feedback(data):
    return stack_factors(*fit_implicit_als(data.ratings))


def warm_start_refit(data):
    users, items = fit(pd.concat([data.ratings, data.events]), 3, start=data.items)
    rows = stack_factors(data.users | users, data.items | items)
    return [
        (side, key, v, key in (users if side == "user" else items))
        for side, key, v in rows
    ]


def retrain_and_promote(data):
    users, items = fit(data.ratings)
    events = data.events[data.events.user_id.isin(users.keys() & data.users.keys())]
    events = events[events.item_id.isin(items.keys() & data.items.keys())]
    old_errors = squared_errors(events, data.users, data.items)
    new_errors = squared_errors(events, users, items)
    return [
        (
            len(events),
            mean(old_errors),
            mean(new_errors),
            bool(sum(new_errors) < sum(old_errors)),
        )
    ]


def solve_factor_rows(ratings, side: str, fixed_factors: Vectors) -> list[tuple]:
    grouped = group_ratings(ratings, side, fixed_factors)
    return [
        (key, len(grouped[key]), vector)
        for key, vector in als_half_step(grouped, fixed_factors).items()
    ]


def update_user_factors(data):
    return solve_factor_rows(data.ratings, "user", data.items)


def update_item_factors(data):
    return solve_factor_rows(data.ratings, "item", data.users)


def stream_user_factors(data):
    return solve_factor_rows(data.events, "user", data.items)


def merge_factors(data):
    updates = {item: vector for item, _, vector in update_item_factors(data)}
    return [
        (item, updates.get(item, old), item in updates)
        for item, old in data.items.items()
    ]


def refresh_touched_users(data):
    affected_users = group_ratings(data.events, "user", data.items)
    factor_rows = solve_factor_rows(
        pd.concat([data.ratings, data.events]), "user", data.items
    )
    existing = [(*row.values(), False) for row in data.rows("user_factors")]
    refreshed = [
        (user, vector, True)
        for user, _, vector in factor_rows
        if user in affected_users
    ]
    return refreshed + [row for row in existing if row[0] not in affected_users]


def erase_users(data):
    target_ids = {row["user_id"] for row in data.rows("target_users")} - {None}
    is_erased = data.ratings.user_id.isin(target_ids)
    n_erased = Counter(data.ratings.item_id[is_erased].tolist())
    recomputed = {
        row[0]: row[1:]
        for row in solve_factor_rows(data.ratings[~is_erased], "item", data.users)
    }
    stored = {row["item_id"]: row["features"] for row in data.rows("item_factors")}
    for item in stored.keys() | n_erased.keys():
        n_remaining, vector = recomputed.get(item, (0, None))
        if n_erased[item]:
            yield item, n_erased[item], n_remaining, (
                "solved" if n_remaining else "removed"
            ), vector
        else:
            yield item, 0, n_remaining, "kept", stored[item]


def reduce_model_rank(data):
    if not data.users or not data.items:
        return [(rank, None, 0, None) for rank in range(1, 11)]
    predictions = np.array([*data.users.values()]) @ np.array([*data.items.values()]).T
    u, singular_values, vt = np.linalg.svd(predictions, full_matrices=False)

    def evaluate_rank(rank: int) -> tuple:
        users = dict(zip(data.users, u[:, :rank] * singular_values[:rank]))
        errors = squared_errors(data.ratings, users, dict(zip(data.items, vt[:rank].T)))
        retained_energy = (singular_values[:rank] ** 2).sum() / (predictions**2).sum()
        return rank, retained_energy, len(errors), mean(errors)

    return [evaluate_rank(rank) for rank in range(1, 11)]


def top_k_rows(queries: Vectors, candidates: Vectors, k=10, seen=None, decimals=None):
    """Score all pairs and yield ``(query, position, candidate, score)`` for each query's top k."""
    ids = np.array(sorted(candidates), dtype=np.int64)
    matrix = np.array([candidates[key] for key in ids.tolist()])
    for query, vector in queries.items() if len(ids) else ():
        scores = (matrix * vector).sum(axis=1)
        order = np.argsort(
            -(scores if decimals is None else scores.round(decimals)), kind="stable"
        )
        excluded_ids = np.array(
            [other_id for other_id, _ in (seen or {}).get(query, [])], dtype=np.int64
        )
        for position, index in enumerate(
            order[~np.isin(ids[order], excluded_ids)][:k], 1
        ):
            yield query, position, int(ids[index]), float(scores[index])


def group_ranked_lists(rows) -> dict[int, list[int]]:
    ranked_lists = defaultdict(list)
    for query, _, candidate, _ in rows:
        ranked_lists[query].append(candidate)
    return ranked_lists


def recommend_top_items(data):
    return top_k_rows(data.users, data.items)


def recommend_unseen_items(data):
    return top_k_rows(data.users, data.items, seen=group_ratings(data.ratings, "user"))


def top_users_per_item(data):
    return top_k_rows(data.items, data.users, 100, group_ratings(data.ratings, "item"))


def train_and_recommend(data):
    users, items = fit(data.ratings)
    target_ids = {row["user_id"] for row in data.rows("target_users")} & users.keys()
    return top_k_rows(
        {u: users[u] for u in target_ids},
        items,
        10,
        group_ratings(data.ratings, "user"),
        6,
    )


def fold_in_new_users(data):
    new_users = {
        u: vector for u, _, vector in stream_user_factors(data) if u not in data.users
    }
    return top_k_rows(new_users, data.items, seen=group_ratings(data.events, "user"))


def unit_vectors(vectors: Vectors) -> Vectors:
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if vector.any()
    }


def cosine_neighbours(vectors: Vectors):
    normalized = unit_vectors(vectors)
    return top_k_rows(
        normalized, normalized, seen={key: [(key, None)] for key in normalized}
    )


def similar_items_by_factors(data):
    return cosine_neighbours(data.items)


def explain_predictions(data):
    by_user = group_ratings(data.ratings, "user", data.items)
    for request_id, user, item, _ in (
        row.values() for row in data.rows("score_requests")
    ):
        if user not in by_user or item not in data.items:
            continue
        x = np.array([data.items[rated_item] for rated_item, _ in by_user[user]])
        weights = x @ np.linalg.solve(x.T @ x + 0.01 * np.eye(10), data.items[item])
        contributions = defaultdict(float)
        for (rated_item, rating), weight in zip(by_user[user], weights):
            contributions[rated_item] += rating * weight
        top_items = sorted(
            contributions,
            key=lambda rated_item: (-round(contributions[rated_item], 6), rated_item),
        )[:3]
        for position, rated_item in enumerate(top_items, 1):
            yield request_id, position, rated_item, contributions[rated_item], sum(
                contributions.values()
            )


def ranking_metrics(data):
    seen = group_ratings(data.ratings, "user")
    ranked_lists = group_ranked_lists(recommend_unseen_items(data))
    rows = []
    for user, entries in group_ratings(data.events, "user").items():
        relevant = {item for item, rating in entries if rating >= 4} - dict(
            seen[user]
        ).keys()
        if relevant and user in data.users:
            gains = [
                1 / math.log2(n + 2)
                for n, item in enumerate(ranked_lists[user])
                if item in relevant
            ]
            ideal_dcg = sum(1 / math.log2(n + 2) for n in range(min(10, len(relevant))))
            rows.append(
                (
                    len(gains) / 10,
                    len(gains) / len(relevant),
                    bool(gains),
                    sum(gains) / ideal_dcg,
                )
            )
    return [(len(rows), *(mean([row[column] for row in rows]) for column in range(4)))]


def recommendation_exposure(data):
    ranked_lists = group_ranked_lists(recommend_top_items(data)).values()
    raters = group_ratings(data.ratings, "item")
    exposure_counts = Counter(item for items in ranked_lists for item in items)
    top1_counts = Counter(items[0] for items in ranked_lists)
    return [
        (item, exposure_counts[item], top1_counts[item], len(dict(raters[item])))
        for item in data.items
    ]


def recommendation_churn(data):
    updated_users = data.vectors("user_factor_updates")
    old_recs = group_ranked_lists(top_k_rows(data.users, data.items))
    new_recs = group_ranked_lists(top_k_rows(updated_users, data.items))
    for user in updated_users.keys() & data.users.keys():
        drift = np.linalg.norm(updated_users[user] - data.users[user])
        yield user, len(set(old_recs[user]) & set(new_recs[user])), old_recs[user][
            0
        ] == new_recs[user][0], drift


def k_core(ratings, min_degree: int = 5) -> list[tuple]:
    while True:
        user_degree = ratings.groupby("user_id").item_id.transform("nunique")
        item_degree = ratings.groupby("item_id").user_id.transform("nunique")
        keep_mask = (user_degree >= min_degree) & (item_degree >= min_degree)
        if keep_mask.all():
            return list(ratings.itertuples(index=False, name=None))
        ratings = ratings[keep_mask]


def prune_sparse_ids(data):
    return k_core(data.ratings)


def rating_graph_components(data):
    adjacency = {side: group_ratings(data.ratings, side) for side in ("user", "item")}
    visited = set()
    for component_id in sorted(adjacency["user"]):
        members, stack = [], [("user", component_id)]
        while stack:
            side, key = node = stack.pop()
            if node not in visited:
                visited.add(node)
                members.append(node)
                stack += [
                    ("item" if side == "user" else "user", other_id)
                    for other_id, _ in adjacency[side][key]
                ]
        sizes = Counter(side for side, _ in members)
        yield from (
            (*node, component_id, sizes["user"], sizes["item"]) for node in members
        )
