"""Logistic regression: Newton's method for binary models with any number of features, MLlib for multinomial ones."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    log,
    stddev_samp,
)

from fitloom.frames import cached, rebalance_scan
from fitloom.functions.numbers import linear_predictor, log_loss
from fitloom.functions.sql_text import column
from fitloom.operators.blocks import Block, Blocks
from fitloom.operators.encoding import FeatureEncoding
from fitloom.operators.hessians import SparseHessian
from fitloom.operators.moments import Moments
from fitloom.operators.newton import (
    Penalty,
    Searches,
    compute_intercept_only_loss_sums,
    design_matrix,
    log_loss_terms,
    compute_loss_sums,
    passes,
    loss_sums_length,
)
from fitloom.operators.sparse_sums import SparseRows

# Iteration limit for the quick fits used by the training jobs.
QUICK_ITERATIONS = 10
# A multinomial fit raises an error if it has not converged after this many iterations.
MULTINOMIAL_ITERATIONS = 10_000
# A value is an extreme outlier above this multiple of its feature's geometric mean magnitude.
OUTLIER_THRESHOLD = 10_000


@dataclass(frozen=True)
class LogisticFit:
    """A binary model on the original feature scale, with the features' sample standard deviations.

    ``history`` holds the objective value at the start and after each iteration.
    """

    row_count: int
    intercept: float
    coefficients: Sequence[float]
    deviations: Sequence[float]
    history: Sequence[float]

    @property
    def objective(self) -> float:
        return self.history[-1]

    @property
    def weights(self) -> list[float]:
        """The coefficients followed by the intercept."""
        return [*self.coefficients, self.intercept]

    def margin(self, feature_cols: Sequence[str]) -> Column:
        """Return the log-odds expression for a model with only numeric features."""
        return linear_predictor(feature_cols, self.coefficients, self.intercept)

    def terms(
        self, names: Sequence, intercept_name: object = "intercept"
    ) -> list[tuple]:
        """Return the name, coefficient and odds ratio of each term. Feature odds ratios are per standard deviation."""
        terms = zip(
            [intercept_name, *names],
            [self.intercept, *self.coefficients],
            [1.0, *self.deviations],
            strict=True,
        )
        return [
            (name, coefficient, _safe_exp(coefficient * stddev))
            for name, coefficient, stddev in terms
        ]


class Candidate(NamedTuple):
    """A model configuration: its penalty and the segments to train on (None for all).

    A warm ``start`` near the optimum, such as the same model fitted on other data, saves about half the passes.
    """

    penalty: Penalty
    segments: Collection[int] | None = None
    start: LogisticFit | None = None

    def uses(self, segment: int) -> bool:
        return self.segments is None or segment in self.segments


class LogisticTrainer:
    """Fits multiple candidates on the same blocks, sharing one Spark job per Newton step."""

    def __init__(self, blocks: Blocks):
        self.blocks = blocks
        self.segments = blocks.moments()

    def fit(
        self, candidates: Sequence[Candidate], max_iterations: int | None = None
    ) -> list[LogisticFit | None]:
        """Fit until convergence or ``max_iterations``. Return None for candidates whose data is missing a class."""
        candidate_moments = [self._moments_of(candidate) for candidate in candidates]
        stddevs = np.array([moments.deviations for moments in candidate_moments])
        searches = _start_searches(candidates, candidate_moments)

        def advance() -> np.ndarray:
            return searches.advance(self._shared_pass(candidates, searches))

        return _run_searches(searches, advance, stddevs, max_iterations)

    def _moments_of(self, candidate: Candidate) -> Moments:
        segment_moments = (
            moments
            for segment, moments in self.segments.items()
            if candidate.uses(segment)
        )
        return Moments.of_parts(segment_moments, self.blocks.slot_count + 1)

    def _shared_pass(
        self, candidates: Sequence[Candidate], searches: Searches
    ) -> np.ndarray:
        """Sum the loss, gradient and Hessian for every active candidate in one pass."""
        active = searches.open_models()
        centres, centre_indices = np.unique(
            searches.centre[active], axis=0, return_inverse=True
        )
        trials = list(
            zip(
                (candidates[i] for i in active),
                centre_indices,
                searches.trial_weights()[active],
            )
        )
        shape = (len(trials), loss_sums_length(self.blocks.slot_count))

        def compute_block_sums(block: Block) -> np.ndarray:
            get_design_matrix = cache(
                lambda centre_idx: design_matrix(block.features, centres[centre_idx])
            )
            sums = np.zeros(shape)
            for i, (candidate, centre_idx, weights) in enumerate(trials):
                if candidate.uses(block.segment):
                    sums[i] = compute_loss_sums(
                        get_design_matrix(centre_idx), block.labels, weights
                    )
            return sums

        return self.blocks.sum(compute_block_sums, shape)


@contextmanager
def logistic_trainer(
    rows: DataFrame,
    encoding: FeatureEncoding,
    segment: str | None = None,
    label: str = "label",
) -> Iterator[LogisticTrainer]:
    """Yield a trainer that reads and caches the input once. Requires a 0/1 ``label`` and finite numeric features.

    ``segment`` names a low-cardinality integer column, such as a fold ID, that candidates can filter on.
    """
    blocks = Blocks.of(rows, encoding, label, segment)
    with cached(blocks.packed), cached(rebalance_scan(blocks.packed)) as packed_df:
        yield LogisticTrainer(Blocks(packed_df, blocks.slot_count))


def fit_logistic(
    rows: DataFrame,
    encoding: FeatureEncoding,
    penalties: Sequence[Penalty],
    max_iterations: int | None = None,
    label: str = "label",
) -> list[LogisticFit | None]:
    """Fit one model per penalty on a 0/1 ``label``. Every result is None if a class is missing.

    The Newton steps are the same for any feature count; sums are sparse if a dense Hessian would not fit in a task.
    """

    def fit_models(
        train_df: DataFrame, model_penalties: Sequence[Penalty]
    ) -> list[LogisticFit | None]:
        if not encoding.is_wide:
            with logistic_trainer(train_df, encoding, label=label) as trainer:
                return trainer.fit(
                    [Candidate(penalty) for penalty in model_penalties], max_iterations
                )
        sparse_rows = SparseRows.of(train_df, encoding, label)
        with cached(sparse_rows.compact):
            return [
                _fit_sparse(sparse_rows, penalty, max_iterations)
                for penalty in model_penalties
            ]

    def fit_with_outliers(penalty: Penalty) -> LogisticFit | None:
        fit = _fit_with_outlier_handling(
            rows,
            outlier_flags,
            encoding,
            label,
            lambda df: fit_models(df, [penalty])[0],
        )
        return fit and replace(
            fit, deviations=[*fit.deviations[: -len(stddevs)], *stddevs]
        )

    all_penalised = all(penalty.reg_param for penalty in penalties)
    outlier_flags, stddevs = (
        ([], []) if all_penalised else _detect_extreme_outliers(rows, encoding.numeric)
    )
    if not outlier_flags:
        return fit_models(rows, penalties)
    return [
        fit_models(rows, [p])[0] if p.reg_param else fit_with_outliers(p)
        for p in penalties
    ]


def fit_multinomial(train_df: DataFrame, penalty: Penalty) -> list[LogisticFit]:
    """Fit a multinomial model on a ``features`` vector and an indexed ``label``, to about six digits of precision.

    Return one fit per class, or an empty list if there are fewer than two classes. The input is read three times,
    so its source should be cached.
    """
    if train_df.isEmpty():
        return []
    summarizer = Summarizer.metrics("count", "std", "min", "max").summary(
        col("features")
    )
    (row_count, raw_std, mins, maxs), labels_vary = train_df.agg(
        summarizer, F.min("label") < F.max("label")
    ).first()
    if not labels_vary:
        return []
    model = (
        build_multinomial_estimator(penalty, MULTINOMIAL_ITERATIONS)
        .setTol(1e-12)
        .fit(train_df)
    )
    if model.summary.totalIterations >= MULTINOMIAL_ITERATIONS:
        raise ArithmeticError(
            f"a multinomial fit did not converge in {MULTINOMIAL_ITERATIONS} iterations"
        )
    stddevs = (raw_std.toArray() * (mins.toArray() < maxs.toArray())).tolist()
    history = model.summary.objectiveHistory
    per_class = zip(
        model.interceptVector.toArray().tolist(),
        model.coefficientMatrix.toArray().tolist(),
    )
    return [
        LogisticFit(row_count, intercept, coefficients, stddevs, history)
        for intercept, coefficients in per_class
    ]


def build_multinomial_estimator(
    penalty: Penalty, max_iterations: int
) -> LogisticRegression:
    """Build an MLlib multinomial logistic regression estimator."""
    return LogisticRegression(
        family="multinomial", maxIter=max_iterations, **to_mllib_penalty_params(penalty)
    )


def to_mllib_penalty_params(penalty: Penalty) -> dict[str, object]:
    """Convert a penalty to the equivalent MLlib parameters."""
    return dict(zip(("regParam", "fitIntercept", "elasticNetParam"), penalty))


def _detect_extreme_outliers(
    rows: DataFrame, numeric_cols: Sequence[str]
) -> tuple[list[Column], list[float]]:
    """Return outlier flags for columns whose stddev far exceeds their typical magnitude, and every column's stddev."""
    values = [column(name).cast("double") for name in numeric_cols]
    geometric_means, stddevs = rows.agg(
        array(*(exp(avg(log(F.abs(value)))) for value in values)),
        array(*map(stddev_samp, values)),
    ).first()
    outlier_flags = [
        F.abs(value) > OUTLIER_THRESHOLD * geometric_mean
        for value, geometric_mean, stddev in zip(values, geometric_means, stddevs)
        if geometric_mean
        and stddev
        and stddev > math.sqrt(OUTLIER_THRESHOLD) * geometric_mean
    ]
    return outlier_flags, stddevs


def _fit_with_outlier_handling(
    rows: DataFrame,
    outlier_flags: Sequence[Column],
    encoding: FeatureEncoding,
    label: str,
    fit_model: Callable[[DataFrame], LogisticFit | None],
) -> LogisticFit | None:
    """Fit without extreme outliers, then add back those that contribute loss and refit.

    An extreme outlier dominates its feature's sum of squares, which makes an unpenalised fit stop prematurely.
    If the excluded rows add no loss under the model fitted on the rest, that model is optimal for all rows.
    """
    is_excluded = col("_aside")
    loss = log_loss(col("_margin"), column(label) == 1)
    flagged_df = rows.withColumn("_aside", array_max(array(*outlier_flags)))
    while fit := fit_model(flagged_df.filter(~is_excluded)):
        scored_df = encoding.with_linear_values(flagged_df, {"_margin": fit.weights})
        skip = is_excluded & (loss < 1e-100)
        row_count, mean_loss, n_restored = scored_df.agg(
            count("*"), avg(loss), count_if(is_excluded & ~skip)
        ).first()
        if not n_restored:
            return replace(
                fit,
                row_count=row_count,
                history=[*fit.history[:-1], min(mean_loss, fit.objective)],
            )
        flagged_df = scored_df.withColumn("_aside", skip)
    return fit_model(rows)


def _fit_sparse(
    rows: SparseRows, penalty: Penalty, max_iterations: int | None
) -> LogisticFit | None:
    row_count, means, stddevs = rows.summary
    one_hot_count = rows.encoding.slot_count - len(rows.encoding.numeric)
    slot_counts = (
        rows.compact.select(explode("hot_slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    freqs = np.bincount(slot_counts["slot"], slot_counts["count"], one_hot_count)[
        :one_hot_count
    ] / max(row_count, 1)
    slot_stddevs = np.append(
        np.sqrt(freqs * (1 - freqs) * row_count / max(row_count - 1, 1)), stddevs[:-1]
    )[None]
    totals = np.array([row_count]), np.rint([row_count * means[-1]])
    searches = Searches.start(
        *totals, np.append(freqs, means[:-1])[None], slot_stddevs, [penalty]
    )

    def advance() -> np.ndarray:
        centre, [weights] = np.append(searches.centre[0], 0.0), searches.trial_weights()
        one_hot_centre = centre * (np.arange(len(centre)) < one_hot_count)
        weights[-1] -= one_hot_centre @ weights
        loss, gradient, raw_hessian = rows.sums(
            centre[one_hot_count:-1], weights, log_loss_terms
        )
        hessian = SparseHessian(raw_hessian, one_hot_centre)
        return searches.advance(
            np.append(loss, hessian.centred(gradient))[None], hessian
        )

    if searches.solvable.all():
        advance()
    return _run_searches(searches, advance, slot_stddevs, max_iterations)[0]


def _run_searches(
    searches: Searches,
    advance: Callable[[], np.ndarray],
    stddevs: np.ndarray,
    max_iterations: int | None,
) -> list[LogisticFit | None]:
    """Run searches whose initial objective is already evaluated. Rejected steps do not count as iterations."""
    histories = [[objective] for objective in searches.objective.tolist()]
    for _ in passes():
        if searches.done.all():
            break
        for model_idx in advance():
            histories[model_idx].append(float(searches.objective[model_idx]))
            searches.done[model_idx] |= len(histories[model_idx]) - 1 == max_iterations
    fields = (searches.row_count, *searches.models(), stddevs)
    fits = map(LogisticFit, *(values.tolist() for values in fields), histories)
    return [fit if solvable else None for fit, solvable in zip(fits, searches.solvable)]


def _start_searches(
    candidates: Sequence[Candidate], moments: Sequence[Moments]
) -> Searches:
    """Initialise the searches and take the first Newton step from the moments, without a pass over the data."""
    row_counts = np.array([m.row_count for m in moments])
    means = np.array([m.means for m in moments])
    searches = Searches.start(
        row_counts,
        np.rint(row_counts * means[:, -1]),
        means[:, :-1],
        np.array([m.deviations for m in moments]),
        [candidate.penalty for candidate in candidates],
    )
    if not searches.done.all():
        inputs = zip(moments, searches.centre, searches.trial_weights()[:, -1])
        searches.advance(
            np.array([compute_intercept_only_loss_sums(*args) for args in inputs])[
                searches.open_models()
            ]
        )
    for model_idx in searches.open_models():
        if warm_start := candidates[model_idx].start:
            searches.try_next(
                model_idx, warm_start.intercept, np.array(warm_start.coefficients)
            )
    return searches


def _safe_exp(log_odds: float) -> float:
    try:
        return math.exp(log_odds)
    except OverflowError:
        return math.inf
