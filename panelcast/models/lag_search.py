"""Best-subset selection of autoregression lags by branch and bound (Furnival and Wilson, 1974).

Each search node has kept some lags and dropped others, and represents the model with every lag except the dropped
ones. Dropping ``j`` more lags increases the SSR at least as much as dropping the ``j``-th cheapest alone, which gives a
lower bound for every model below the node. This prunes most subtrees while still finding the exact optimum.

Each Spark row holds some subtrees of one series. A task searches a row up to a node budget, and the remaining subtrees
are redistributed with the series' best score so far. Every row needs a copy of its series' triangular factor, so rows
are split only when too few remain to keep all tasks busy. Easy series finish in the first pass, and hard ones are
spread across many tasks to avoid stragglers.
"""

import functools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    flatten,
    least,
    lit,
    log,
    sequence,
    size,
    struct,
    xxhash64,
)

from panelcast.functions.columns import alias_columns
from panelcast.kernels.regression import (
    Regression,
    autoregression_matrix,
    triangular_factor,
)
from panelcast.operators.packed import map_series
from panelcast.operators.skew import with_group_totals
from panelcast.workspace import checkpoint, repartition_across_cores, task_count

PROBLEM_FIELDS = "_triangle array<double>, _rows long"
MAX_SUPPORTED_LAG = 63  # each subset is stored as a bitmask in one integer

_NODES_PER_BATCH = 256
_NODES_PER_SPLIT = 16
_ROWS_PER_CORE = 4
_BUDGET_GROWTH = 16
# Scores within this tolerance are rechecked with a fresh factorisation. It also stops rounding from pruning a node.
_SCORE_TOLERANCE = 1e-7
_SEARCH_RESULT_FIELDS = "best struct<rank: double, size: int, lags: array<int>, score: double>, subtrees array<array<long>>"


def search_lags(
    series: DataFrame,
    keys: Sequence[str],
    max_lag: int,
    criterion: str = "bic",
    first_budget: int = 1024,
) -> DataFrame:
    """Add the subset of ``lags`` in 1..``max_lag`` that minimises ``criterion``, and its value, to each packed series.

    The criterion is ``N * ln(SSR / N)`` plus a penalty per lag, on the ``N`` rows that all candidates can use. Ties go to
    fewer, then smaller lags. Both columns are NULL if the full regression is singular or fits perfectly.
    ``first_budget`` is the number of nodes searched before work is first redistributed; it does not affect the result.
    """

    def build_problem(y: np.ndarray) -> tuple | None:
        matrix = autoregression_matrix(y, range(1, max_lag + 1), max_lag)
        return to_search_problem(
            Regression.from_factors(
                triangular_factor(matrix), len(matrix), np.abs(y).max(initial=0)
            )
        )

    return solve_problems(
        map_series(series, build_problem, PROBLEM_FIELDS, "values"),
        keys,
        max_lag,
        criterion,
        first_budget,
    )


def to_search_problem(full_model: Regression) -> tuple | None:
    """Return the ``PROBLEM_FIELDS`` of a regression on all lags, or None if it is singular or fits perfectly."""
    return (
        None
        if np.isnan(full_model.ssr) or full_model.perfect
        else (full_model.triangle.ravel(), full_model.rows)
    )


def solve_problems(
    problems: DataFrame,
    keys: Sequence[str],
    max_lag: int,
    criterion: str = "bic",
    first_budget: int = 1024,
) -> DataFrame:
    """Like :func:`search_lags`, for rows that already have the ``PROBLEM_FIELDS``."""
    n = col("_rows")
    penalties = {"aic": lit(2), "bic": log(n), "hqic": 2 * log(log(n))}
    if (
        criterion not in penalties
        or not 1 <= max_lag <= MAX_SUPPORTED_LAG
        or first_budget < 1
    ):
        raise ValueError(
            f"choose a criterion of {sorted(penalties)}, 1 to {MAX_SUPPORTED_LAG} lags and a positive budget"
        )
    problems = checkpoint(problems.withColumn("_series", struct(lit(0), *keys)))
    root = alias_columns(
        price=penalties[criterion] / n,
        nodes=lit([0, 0]).cast("array<long>"),
        to_beat=lit(math.inf),
    )
    pending = problems.dropna(subset="_rows").select("_series", "_triangle", *root)
    results = []
    while True:
        search = functools.partial(
            _search_subtrees, budget=first_budget * _BUDGET_GROWTH ** len(results)
        )
        searched = checkpoint(
            map_series(
                pending,
                search,
                _SEARCH_RESULT_FIELDS,
                "_triangle",
                "price",
                "nodes",
                "to_beat",
            )
        )
        results.append(searched.select("_series", "best"))
        if not (num_pending := searched.filter(size("subtrees") > 0).count()):
            break
        pending = _redistribute_subtrees(
            searched,
            ways=math.ceil(
                task_count(searched.sparkSession, _ROWS_PER_CORE) / num_pending
            ),
        )

    best_models = (
        functools.reduce(DataFrame.union, results)
        .groupBy("_series")
        .agg(F.min("best").alias("_best"))
    )
    output_columns = {
        "lags": col("_best.lags"),
        "criterion": n * (col("_best.score") - log(n)),
    }
    return (
        problems.join(best_models, "_series", "left")
        .withColumns(output_columns)
        .drop("_series", "_triangle", "_rows", "_best")
    )


def _redistribute_subtrees(searched: DataFrame, ways: int) -> DataFrame:
    """Split each row's unexplored subtrees into at most ``ways`` rows, with the series' best score as ``to_beat``."""
    join_keys = ["_series", "_row"]
    rows = searched.withColumn(
        "way", explode(sequence(lit(0), least(lit(ways - 1), size("subtrees"))))
    )
    rows = rows.withColumns(
        {"_row": xxhash64("nodes", "way"), "score": least("to_beat", "best.score")}
    )
    # Aggregate the scores separately so that factors and nodes are shuffled only once.
    scores = with_group_totals(
        rows.select(*join_keys, "score"), ["_series"], "_row", to_beat=F.min("score")
    ).drop("score")
    nodes = flatten(
        F.filter("subtrees", lambda _, index: index % ways == col("way"))
    ).alias("nodes")
    splits = rows.filter(col("way") < size("subtrees")).select(
        *join_keys, "_triangle", "price", nodes
    )
    return (
        repartition_across_cores(splits, *join_keys)
        .join(scores.hint("shuffle_hash"), join_keys)
        .drop("_row")
    )


class _Nodes(NamedTuple):
    """A batch of search nodes with the same number of undecided lags.

    For each undecided lag, ``directions`` holds its component orthogonal to the model's other lags, as a unit vector in
    the coordinates of the triangular factor. Dropping the lag adds the target's squared projection on it to the SSR.
    """

    dropped: np.ndarray
    undecided: np.ndarray
    directions: np.ndarray
    ssr: np.ndarray

    @classmethod
    def from_masks(cls, triangle: np.ndarray, masks: np.ndarray) -> "_Nodes":
        """Build one node per row of ``masks``, which holds the bitmasks of its decided and dropped lags."""
        decided, dropped = masks.T
        count = len(dropped)
        lags = np.arange(len(triangle) - 1)
        directions = np.tile(
            _normalise_vectors(np.linalg.inv(triangle[:-1, :-1])), (count, 1, 1)
        )
        nodes = cls(
            0 * dropped,
            np.tile(lags, (count, 1)),
            directions,
            np.full(count, triangle[-1, -1] ** 2),
        )
        for _ in range(int(decided[0]).bit_count()):
            lag_indices = (decided[:, None] >> nodes.undecided & 1).argmax(axis=1)
            nodes = nodes.decide(
                lag_indices,
                dropped >> nodes.undecided[np.arange(count), lag_indices] & 1,
                triangle[:-1, -1],
            )
        return nodes

    def masks(self) -> np.ndarray:
        full_mask = (1 << self.directions.shape[2]) - 1
        return np.column_stack(
            [full_mask - (1 << self.undecided).sum(axis=1), self.dropped]
        )

    def take(self, rows: np.ndarray | slice) -> "_Nodes":
        return _Nodes(*(field[rows] for field in self))

    def decide(
        self, lag_indices: np.ndarray, drop: np.ndarray, target: np.ndarray
    ) -> "_Nodes":
        """Drop or keep one undecided lag of each node."""
        count, num_undecided, num_lags = self.directions.shape
        selected = np.arange(num_undecided) == lag_indices[:, None]
        removed = self.directions[selected] * drop[:, None]
        remaining = self.directions[~selected].reshape(
            count, num_undecided - 1, num_lags
        )
        return _Nodes(
            self.dropped | drop << self.undecided[selected],
            self.undecided[~selected].reshape(count, num_undecided - 1),
            _normalise_vectors(
                remaining - remaining @ removed[:, :, None] * removed[:, None]
            ),
            self.ssr + (removed @ target) ** 2,
        )

    def scores(
        self,
        price: float,
        ssr_increases: np.ndarray | float = 0.0,
        drop_counts: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return a column of node scores, or one column per entry of ``drop_counts`` given its ``ssr_increases``."""
        model_sizes = self.directions.shape[2] - np.bitwise_count(self.dropped).astype(
            int
        )
        return np.log(self.ssr[:, None] + ssr_increases) + price * (
            model_sizes[:, None] - drop_counts
        )


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.vecdot(vectors, vectors))[..., None]


def _search_subtrees(
    flat: np.ndarray, price: float, masks: np.ndarray, to_beat: float, budget: int
) -> tuple:
    """Return the best model found below the given nodes (None if worse than ``to_beat``) and the unexplored subtrees."""
    triangle, masks = flat.reshape(math.isqrt(len(flat)), -1), masks.reshape(-1, 2)
    target, depths, candidates = triangle[:-1, -1], np.bitwise_count(masks[:, 0]), {}
    stack = [
        _Nodes.from_masks(triangle, masks[depths == depth])
        for depth in np.unique(depths)
    ]

    def update_best(nodes: _Nodes) -> None:
        nonlocal to_beat
        scores = nodes.scores(price)[:, 0]
        to_beat = min(to_beat, scores.min())
        near_best = scores <= to_beat + _SCORE_TOLERANCE
        candidates.update(zip(nodes.dropped[near_best].tolist(), scores[near_best]))

    # Greedy backward elimination finds a good model early, which improves pruning.
    update_best(greedy := stack[0])
    while greedy.undecided.size:
        update_best(
            greedy := greedy.decide(
                np.abs(greedy.directions @ target).argmin(axis=1),
                greedy.dropped >= 0,
                target,
            )
        )

    while stack and budget > 0:
        nodes = stack.pop()
        ssr_increases = (nodes.directions @ target) ** 2
        drop_counts = np.arange(1, ssr_increases.shape[1] + 1)
        bounds = nodes.scores(price, np.sort(ssr_increases), drop_counts).min(
            axis=1, initial=np.inf
        )
        branch_rows = np.argsort(-bounds)[
            np.count_nonzero(bounds > to_beat + _SCORE_TOLERANCE) :
        ].repeat(2)
        budget -= len(branch_rows)
        # Branch on the most important lag so the subtree without it is pruned early. Push the best bounds last.
        for start in range(0, len(branch_rows), _NODES_PER_BATCH):
            rows = branch_rows[start : start + _NODES_PER_BATCH]
            stack.append(
                nodes.take(rows).decide(
                    ssr_increases[rows].argmax(axis=1), np.arange(len(rows)) % 2, target
                )
            )
            update_best(stack[-1])

    def refit(dropped: int) -> tuple:
        columns = [column for column in range(len(target)) if not dropped >> column & 1]
        exact_score = math.log(
            triangular_factor(triangle[:, [*columns, -1]])[-1, -1] ** 2
        ) + price * len(columns)
        return (
            round(exact_score, 12),
            len(columns),
            [column + 1 for column in columns],
            exact_score,
        )

    best = min(
        (
            refit(dropped)
            for dropped, score in candidates.items()
            if score <= to_beat + _SCORE_TOLERANCE
        ),
        default=None,
    )
    splits = (
        (nodes, start)
        for nodes in stack
        for start in range(0, len(nodes.ssr), _NODES_PER_SPLIT)
    )
    return best, [
        nodes.take(slice(start, start + _NODES_PER_SPLIT)).masks().ravel()
        for nodes, start in splits
    ]
