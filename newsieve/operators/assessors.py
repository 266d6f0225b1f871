"""Inter-assessor agreement metrics for relevance judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, max_by, try_divide, when

from newsieve.functions.weighting import SCORE_DECIMALS
from newsieve.operators.evaluation import MAX_GRADE, PAIR
from newsieve.scale.joins import skew_aware_join
from newsieve.scale.scratch import materialize

_GRADES = range(MAX_GRADE + 1)


def agreement(judgments: DataFrame) -> DataFrame:
    """Compare each assessor's latest valid grades with the other assessors' grades for the same query-document pairs.

    ``agreement`` is the fraction of comparisons with equal grades, ``bias`` is the mean of the assessor's grade minus
    the other grade, and ``kappa`` is Cohen's chance-corrected agreement. To avoid a self-join of assessors, each grade
    is joined to its pair's grade histogram, from which all of its comparisons are derived.
    """
    valid = judgments.filter(
        col("grade").between(0, MAX_GRADE) & col("assessor").isNotNull()
    )
    latest = materialize(
        valid.groupBy(*PAIR, "assessor").agg(
            max_by("grade", "judgment_id").alias("grade")
        )
    )
    own_grade = col("grade")
    histograms = latest.groupBy(*PAIR).agg(
        array(*(count_if(own_grade == grade) for grade in _GRADES)).alias("given")
    )
    other_counts = [
        col("given")[grade] - (own_grade == grade).cast("long") for grade in _GRADES
    ]

    comparisons = F.sum(sum(other_counts))
    agreements = F.sum(col("given")[own_grade] - 1)
    own_marginals = (
        F.sum(when(own_grade == grade, sum(other_counts)).otherwise(0))
        for grade in _GRADES
    )
    expected_agreements = sum(
        try_divide(marginal, comparisons) * F.sum(count)
        for marginal, count in zip(own_marginals, other_counts)
    )
    total_grade_diff = F.sum(
        sum((own_grade - grade) * count for grade, count in zip(_GRADES, other_counts))
    )
    return (
        skew_aware_join(latest, materialize(histograms), PAIR, salt_by="assessor")
        .groupBy("assessor")
        .agg(
            F.count("*").alias("pairs"),
            comparisons.alias("comparisons"),
            try_divide(agreements, comparisons).alias("agreement"),
            try_divide(total_grade_diff, comparisons).alias("bias"),
            F.round(
                try_divide(
                    agreements - expected_agreements, comparisons - expected_agreements
                ),
                SCORE_DECIMALS,
            ).alias("kappa"),
        )
    )
