"""Tail probabilities as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from genemelt.functions.arrays import double_array


def student_t_two_sided(t_statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value of a t statistic using Spark's bundled Commons Math."""
    return F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        degrees_of_freedom / (degrees_of_freedom + t_statistic * t_statistic),
        degrees_of_freedom / 2,
        F.lit(0.5),
    ).cast("double")


def hypergeometric_upper_tail(
    hits: Column, total_successes: Column, draws: Column, population: int
) -> Column:
    """Compute the probability of at least ``hits`` successes in ``draws`` without replacement."""
    log_factorial = double_array(math.lgamma(n + 1) for n in range(population + 1))

    def log_choose(n: Column, k: Column) -> Column:
        return log_factorial[n] - log_factorial[k] - log_factorial[n - k]

    def pmf(k: Column) -> Column:
        log_numerator = log_choose(total_successes, k) + log_choose(
            population - total_successes, draws - k
        )
        return F.exp(log_numerator - log_choose(F.lit(population), draws))

    tail_values = F.sequence(hits, F.least(total_successes, draws))
    return F.least(
        F.aggregate(tail_values, F.lit(0.0), lambda acc, k: acc + pmf(k)), F.lit(1.0)
    )
