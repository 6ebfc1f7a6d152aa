"""Predictors of weapon use: a probability model for armed reports, and association rules."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    hour,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from beatwatch.functions.incidents import normalized_crime, is_armed
from beatwatch.functions.sums import deterministic_sum
from beatwatch.functions.text import normalize_text
from beatwatch.operators.joins import materialize_lookup
from beatwatch.operators.reports import deduplicate_reports
from beatwatch.scratch import materialize

# Pseudo-count that smooths each crime type's armed rate towards the overall rate.
_PRIOR_REPORTS = 3

# Ridge (L2) penalties for the hour and city effects, in the order they are fitted.
_RIDGE = {"hour": 1.0, "city": 4.0}


def _hash_features() -> dict[str, Column]:
    """Hash each categorical feature, which keeps free text compact and gives null its own level."""
    return {
        "crime": xxhash64(normalized_crime()),
        "hour": xxhash64(floor(hour("date_of_occurrence") / 2)),
        "city": xxhash64(normalize_text(col("city"))),
    }


@dataclass(frozen=True)
class ArmedModel:
    """A logistic model of whether a report is armed, with crime, hour and city effects.

    Effects are stored as DataFrames, so cardinality is not limited. Unseen levels have zero effect.
    """

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, reports: DataFrame) -> "ArmedModel":
        """Fit the model in a single scan of reports with a boolean ``armed`` label.

        The crime effect comes from each crime type's smoothed armed rate. Hour and city are then
        each fitted with one ridge-penalized Newton step on the residuals of the preceding features.
        """
        levels = [
            level.alias(f"{name}_level") for name, level in _hash_features().items()
        ]
        counts = materialize(
            reports.groupBy(*levels).agg(
                count("*").alias("reports"), count_if("armed").alias("hits")
            )
        )
        total, armed_count = (
            counts.agg(F.sum("reports"), F.sum("hits")).fillna(0).first()
        )
        base_rate = (armed_count + 0.5) / (total + 1)
        intercept = math.log(base_rate / (1 - base_rate))

        odds = (F.sum("hits") + _PRIOR_REPORTS * base_rate) / (
            F.sum(col("reports") - col("hits")) + _PRIOR_REPORTS * (1 - base_rate)
        )
        crime_effects = counts.groupBy("crime_level").agg(
            (log(odds) - intercept).alias("crime_effect")
        )
        model = cls(intercept, {"crime": materialize_lookup(crime_effects)})

        probability = col("armed_probability")
        gradient = deterministic_sum(col("hits") - col("reports") * probability)
        fisher_information = deterministic_sum(
            col("reports") * probability * (1 - probability)
        )
        for name, penalty in _RIDGE.items():
            newton_step = (gradient / (fisher_information + penalty)).alias(
                f"{name}_effect"
            )
            effect = (
                model._with_probability(counts)
                .groupBy(f"{name}_level")
                .agg(newton_step)
            )
            model = cls(intercept, {**model.effects, name: materialize_lookup(effect)})
        return model

    def score(self, reports: DataFrame) -> DataFrame:
        """Add the predicted ``armed_probability`` to each report."""
        levels = {f"{name}_level": level for name, level in _hash_features().items()}
        scored = self._with_probability(reports.withColumns(levels))
        return scored.select(*reports.columns, "armed_probability")

    def _with_probability(self, df: DataFrame) -> DataFrame:
        log_odds = lit(self.intercept)
        for name, effect in self.effects.items():
            df = df.join(effect, f"{name}_level", "left")
            log_odds += coalesce(f"{name}_effect", lit(0.0))
        return df.withColumn("armed_probability", 1 / (1 + exp(-log_odds)))


def score_unseen_reports(reports: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Fit an :class:`ArmedModel` and score every deduplicated report outside the training set.

    These are the reports with no weapon entry, plus a holdout set for evaluation. The split is by
    ``report_id``, so that versions of one report cannot leak between training and holdout.
    """
    armed = when(col("weapon_used").isNotNull(), is_armed()).alias("armed")
    labelled = materialize(
        deduplicate_reports(reports).select(
            "report_id", "city", "crime_description", "date_of_occurrence", armed
        )
    )
    is_training = col("armed").isNotNull() & (col("report_id") % holdout_modulus != 0)
    model = ArmedModel.fit(labelled.filter(is_training))
    return model.score(labelled.filter(~is_training)).drop("date_of_occurrence")


def mine_weapon_rules(
    reports: DataFrame,
    min_count: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules that predict the weapon, with their confidence and lift.

    Antecedents combine city, crime and quarter of the day. There are only seven combinations, so
    all are counted exactly from one aggregated table. Conditions that a rule does not use are null.
    """
    conditions = ["city", "crime", "day_quarter"]
    counts = (
        deduplicate_reports(reports.filter(col("weapon_used").isNotNull()))
        .groupBy(
            "city",
            normalize_text(col("crime_description")).alias("crime"),
            floor(hour("date_of_occurrence") / 6).cast("int").alias("day_quarter"),
            normalize_text(col("weapon_used")).alias("weapon"),
        )
        .count()
    )

    def build_antecedent(mask: tuple[bool, ...]) -> Column:
        fields, is_complete = [], lit(True)
        for name, is_used in zip(conditions, mask):
            fields.append(when(lit(is_used), col(name)).alias(name))
            is_complete &= col(name).isNotNull() | (not is_used)
        return when(is_complete, struct(*fields, lit(any(mask)).alias("is_rule")))

    antecedents = array_compact(
        array(*map(build_antecedent, product([True, False], repeat=3)))
    )
    support_counts = materialize(
        counts.withColumn("premise", explode(antecedents))
        .groupBy("premise", "weapon")
        .agg(F.sum("count").alias("support_count"))
    )
    support = col("support_count")
    weapon_totals = support_counts.filter(~col("premise.is_rule")).select(
        "weapon", support.alias("overall")
    )
    total = weapon_totals.agg(F.sum("overall")).first()[0] or 0
    antecedent_totals = support_counts.groupBy("premise").agg(
        F.sum(support).alias("meeting")
    )

    confidence = support / col("meeting")
    return (
        support_counts.filter("premise.is_rule")
        .filter(support >= max(min_count, math.ceil(total * min_support)))
        .join(antecedent_totals, "premise")
        .filter(
            support * min_confidence.denominator
            >= col("meeting") * min_confidence.numerator
        )
        .join(weapon_totals, "weapon")
        .select(
            *[col("premise")[name].alias(name) for name in conditions],
            "weapon",
            support,
            confidence.alias("confidence"),
            (confidence / (col("overall") / total)).alias("lift"),
        )
    )
