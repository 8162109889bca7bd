"""A multinomial logit with one utility per option and a standard normal prior on each.

An option is chosen from a menu (choice set) with probability exp(utility) / the menu's sum of exp(utility).
The fit maximizes the log-posterior by gradient ascent, scaling steps by each option's curvature and using
Nesterov momentum that restarts whenever it opposes the gradient. Because of the prior, the largest absolute
gradient component bounds the error in every utility, which gives a guaranteed stopping criterion.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from shelfkin.operators.joins import lookup_join
from shelfkin.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Reaching this limit raises an error; an unconverged fit is never returned.
_MAX_STEPS = 100_000
# Each row holds five numbers, so a task receives at most 200 MB.
_TASK_ROWS = 5_000_000


def fit_utilities(
    menus: DataFrame,
    market_columns: Sequence[str],
    tolerance: float = 0.005,
    task_rows: int = _TASK_ROWS,
) -> DataFrame:
    """Estimate each ``option``'s ``utility`` to within ``tolerance`` of the optimum.

    Args:
        menus: A materialized table with one row per ``menu`` and ``option``, the number of ``choices`` made
            from that menu, and the option's ``wins`` among them.
        market_columns: Columns that identify a market. No menu or option may span markets, and each market
            has its own momentum.
        tolerance: The maximum error allowed in a utility.
        task_rows: Markets with up to this many rows are fitted within a single task, which avoids a shuffle
            per iteration. Larger markets run the same iterations as distributed joins.
    """
    menus = menus.select(
        xxhash64(*market_columns).alias("market"), "menu", "option", "choices", "wins"
    )
    large_markets = menus.groupBy("market").count().where(col("count") > task_rows)
    large_markets, metrics = materialize_with_metrics(
        large_markets, "large-markets", markets=count("*")
    )
    if not metrics["markets"]:
        return _fit_in_tasks(menus, tolerance)
    small_market_menus, large_market_menus = (
        materialize(lookup_join(menus, large_markets, ["market"], how), "menus")
        for how in ("anti", "semi")
    )
    return _fit_in_tasks(small_market_menus, tolerance).union(
        _fit_in_tables(large_market_menus, tolerance)
    )


def _fit_in_tasks(menus: DataFrame, tolerance: float) -> DataFrame:
    """Fit each market in one task. Like ``_fit_in_tables``, stop at the first step where all are within tolerance."""
    option_hash = xxhash64("option").alias("code")
    markets = menus.select(
        "market", xxhash64("menu").alias("menu"), option_hash, "choices", "wins"
    ).groupBy("market")
    checkpoint = IterationCheckpoint(menus.sparkSession, "utilities")
    min_steps = 0
    while True:
        fitted = markets.applyInArrow(
            _make_gradient_ascent_solver(tolerance, min_steps),
            "market bigint, code bigint, utility double, steps bigint",
        )
        fitted, step_counts = checkpoint.save(
            fitted, fewest=F.min("steps"), most=F.max("steps")
        )
        if step_counts["fewest"] == step_counts["most"]:
            options = menus.select("market", option_hash, "option").distinct()
            return options.join(fitted, ["code", "market"]).select("option", "utility")
        min_steps = step_counts["most"]


def _make_gradient_ascent_solver(
    tolerance: float, min_steps: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a NumPy solver for one market that mirrors ``_with_gradient`` and ``_apply_gradient_step``.

    The solver is a self-contained closure, so executors don't need this library installed.
    """

    def fit_market(table: pa.Table) -> pa.Table:
        encoded = [
            table[name].combine_chunks().dictionary_encode()
            for name in ("menu", "code")
        ]
        menu_idx, option_idx = (
            column.indices.to_numpy().astype(np.intp) for column in encoded
        )
        wins = np.bincount(option_idx, table["wins"].to_numpy())
        choices = np.zeros(menu_idx.max() + 1)
        choices[menu_idx] = table["choices"].to_numpy()
        utility = np.zeros(len(wins))
        base_utility = np.zeros(len(wins))
        momentum_steps = 0
        for step in range(_MAX_STEPS):
            exp_utility = np.exp(utility)
            expected_wins = exp_utility * np.bincount(
                option_idx,
                (choices / np.bincount(menu_idx, exp_utility[option_idx]))[menu_idx],
            )
            gradient = wins - expected_wins - utility
            if step >= min_steps and np.abs(gradient).max() <= tolerance:
                market_ids, step_counts = (
                    np.full(len(wins), value)
                    for value in (table["market"][0].as_py(), step)
                )
                return pa.table(
                    {
                        "market": market_ids,
                        "code": encoded[1].dictionary,
                        "utility": utility,
                        "steps": step_counts,
                    }
                )
            delta = (
                utility + np.clip(gradient / (1 + expected_wins), -1, 1) - base_utility
            )
            delta -= delta.mean()
            momentum_steps = momentum_steps + 1 if (gradient * delta).sum() > 0 else 0
            base_utility += delta
            utility = base_utility + momentum_steps / (momentum_steps + 3) * delta
        raise RuntimeError("the utilities did not converge")

    return fit_market


def _fit_in_tables(menus: DataFrame, tolerance: float) -> DataFrame:
    """Fit utilities with distributed joins, returning only the convergence metric to the driver at each step."""
    state = menus.groupBy("option", "market").agg(F.sum("wins").alias("wins"))
    checkpoint = IterationCheckpoint(menus.sparkSession, "utilities")
    state, _ = checkpoint.save(
        state.withColumns({"utility": lit(0.0), "landed": lit(0.0), "run": lit(0)})
    )
    for _ in range(_MAX_STEPS):
        state, metrics = checkpoint.save(
            _with_gradient(menus, state), steepest=F.max(F.abs("gradient"))
        )
        if (metrics["steepest"] or 0) <= tolerance:
            return state.select("option", "utility")
        state = _apply_gradient_step(state)
    raise RuntimeError("the utilities did not converge")


def _with_gradient(menus: DataFrame, state: DataFrame) -> DataFrame:
    """Add each option's ``expected`` wins and its ``gradient``."""
    menu_utilities = lookup_join(menus, state.select("option", "utility"), ["option"])
    rates = menu_utilities.groupBy("menu").agg(
        (F.max("choices") / F.sum(exp("utility"))).alias("rate")
    )
    exposures = (
        lookup_join(menus, rates, ["menu"])
        .groupBy("option")
        .agg(F.sum("rate").alias("exposure"))
    )
    with_expected = state.join(exposures, "option").withColumn(
        "expected", exp("utility") * col("exposure")
    )
    return with_expected.withColumn(
        "gradient", col("wins") - col("expected") - col("utility")
    )


def _apply_gradient_step(state: DataFrame) -> DataFrame:
    """Return the state after one gradient ascent step with momentum.

    ``landed`` is the utility before momentum is applied, and ``run`` counts the steps since the last restart.
    A market's utilities sum to zero at the optimum, and a constant shift changes no choice, so they are centred.
    """
    clipped_step = greatest(
        least(col("gradient") / (1 + col("expected")), lit(1)), lit(-1)
    )
    state = state.withColumn("stride", col("utility") + clipped_step - col("landed"))
    gain = covar_pop("gradient", "stride")
    market_stats = state.groupBy("market").agg(
        avg("stride").alias("drift"), gain.alias("gain")
    )
    delta = col("stride") - col("drift")
    momentum_steps = when(col("gain") > 0, col("run") + 1).otherwise(0)
    base_utility = col("landed") + delta
    updates = {
        "utility": base_utility + momentum_steps / (momentum_steps + 3) * delta,
        "landed": base_utility,
        "run": momentum_steps,
    }
    return (
        lookup_join(state, market_stats, ["market"])
        .withColumns(updates)
        .select("option", "market", "wins", *updates)
    )
