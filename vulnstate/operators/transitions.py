"""State-machine views over the decision history: validity, regressions, latencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnstate.functions import whole_days_between
from vulnstate.schemas import FINAL_STATES, NON_FINAL_STATES

KEY = "advisory_id"


def version_pairs(history: DataFrame) -> DataFrame:
    """Each version with the state of the advisory's previous version (NULL for the first)."""
    w = Window.partitionBy(KEY).orderBy("effective_from")
    return history.select(
        KEY,
        "effective_from",
        F.lag("state").over(w).alias("from_state"),
        F.col("state").alias("to_state"),
        *[c for c in ("reason_code",) if c in history.columns],
    )


def state_type(state: Column, final=FINAL_STATES, non_final=NON_FINAL_STATES) -> Column:
    """'final', 'non_final', or NULL for NULL or unknown state names."""
    return F.when(state.isin(*final), F.lit("final")).when(state.isin(*non_final), F.lit("non_final"))


def validate(pairs: DataFrame, final=FINAL_STATES, non_final=NON_FINAL_STATES, allow_regressions: bool = False) -> DataFrame:
    """Add ``is_valid`` and ``reason`` judging ``from_state -> to_state``, checks in order.

    Unknown target: invalid. No prior state: valid. Unknown prior: invalid. Same state:
    valid. Final to non-final: valid only when regressions are allowed. Otherwise valid.
    """
    known = list(final) + list(non_final)
    frm, to = F.col("from_state"), F.col("to_state")
    regression = frm.isin(*final) & to.isin(*non_final)
    reason = (
        F.when(~F.coalesce(to.isin(*known), F.lit(False)), F.concat(F.lit("Invalid target state: "), F.coalesce(to, F.lit("None"))))
        .when(frm.isNull(), F.lit(None))
        .when(~frm.isin(*known), F.concat(F.lit("Invalid current state: "), frm))
        .when(frm == to, F.lit(None))
        .when(
            regression & F.lit(not allow_regressions),
            F.concat(F.lit("Regression not allowed: "), frm, F.lit(" (final) -> "), to, F.lit(" (non-final)")),
        )
    )
    return pairs.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def describe(pairs: DataFrame, final=FINAL_STATES, non_final=NON_FINAL_STATES, allow_regressions: bool = False) -> DataFrame:
    """``validate`` plus both state types and ``is_regression`` (final to non-final)."""
    judged = validate(pairs, final, non_final, allow_regressions)
    return judged.withColumns(
        {
            "from_type": state_type(F.col("from_state"), final, non_final),
            "to_type": state_type(F.col("to_state"), final, non_final),
        }
    ).withColumn(
        "is_regression", F.coalesce((F.col("from_type") == "final") & (F.col("to_type") == "non_final"), F.lit(False))
    )


def allowed_transitions(states: DataFrame, final=FINAL_STATES, non_final=NON_FINAL_STATES) -> DataFrame:
    """For each distinct state in ``states.state`` plus both sets: its type and allowed targets.

    A non-final state may move to any known state, a final state to final states only,
    and an unknown name nowhere.
    """
    known = sorted(set(final) | set(non_final))
    spark = states.sparkSession
    declared = spark.createDataFrame([(s,) for s in known], "state string")
    all_states = states.select("state").where(F.col("state").isNotNull()).unionByName(declared).distinct()
    s = F.col("state")
    targets = (
        F.when(s.isin(*non_final), F.array(*[F.lit(x) for x in known]))
        .when(s.isin(*final), F.array(*[F.lit(x) for x in sorted(set(final))]))
        .otherwise(F.array().cast("array<string>"))
    )
    return all_states.select("state", state_type(s, final, non_final).alias("state_type"), targets.alias("allowed_targets"))


def transition_counts(history: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Count (previous state, state) pairs between consecutive versions that differ.

    An advisory's first version comes from 'unknown'; a closure without a successor is
    not a transition. With ``run_ts`` only versions starting at that instant count.
    """
    pairs = version_pairs(history).withColumn("from_state", F.coalesce("from_state", F.lit("unknown")))
    if run_ts is not None:
        pairs = pairs.where(F.col("effective_from") == run_ts)
    return (
        pairs.where(~F.col("from_state").eqNullSafe(F.col("to_state")))
        .groupBy("from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def recorded_transitions(records: DataFrame) -> DataFrame:
    """:func:`transition_counts` of the runs in ``records``, from the counts that each run recorded."""
    pair = F.split("pair", "->")
    return (
        records.select(F.explode("transitions").alias("pair", "n"))
        .groupBy(pair[0].alias("from_state"), pair[1].alias("to_state"))
        .agg(F.sum("n").alias("transitions"))
    )


def regression_report(history: DataFrame) -> DataFrame:
    """Transitions from a final to a non-final state, with when and the new reason code."""
    described = describe(version_pairs(history))
    return described.where(F.col("is_regression")).select(
        KEY, "from_state", "to_state", F.col("effective_from").alias("at"), "reason_code"
    )


def fix_latency(history: DataFrame) -> DataFrame:
    """Days from an advisory's first version to its first 'fixed' version."""
    per = history.groupBy(KEY).agg(
        F.min("effective_from").alias("first_seen"),
        F.min(F.when(F.col("state") == "fixed", F.col("effective_from"))).alias("first_fixed"),
    )
    return per.where(F.col("first_fixed").isNotNull()).select(
        KEY, "first_seen", "first_fixed", whole_days_between("first_fixed", "first_seen").alias("latency_days")
    )
