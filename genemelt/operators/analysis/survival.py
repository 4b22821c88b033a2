"""Survival analysis of patients with high versus low expression of a gene.

Samples are aggregated to counts per follow-up day before any window function runs, so window size
is bounded by the number of days rather than the number of patients.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genemelt.operators.joins import join_lookup
from genemelt.operators.medians import compute_medians
from genemelt.operators.order_statistics import compute_gene_medians
from genemelt.operators.profiles import Profiles, gene_level_agg, measurements
from genemelt.operators.revisions import get_current_records
from genemelt.sources.scratch import checkpoint


def outcomes(sample_sheet: DataFrame) -> DataFrame:
    """Return current records with non-negative ``follow_up_days`` and non-null ``deceased``."""
    current_df = get_current_records(sample_sheet, "follow_up_days", "deceased")
    return current_df.where(
        (F.col("follow_up_days") >= 0) & F.col("deceased").isNotNull()
    )


def logrank_screen(profiles: Profiles, sample_sheet: DataFrame) -> DataFrame:
    """Run a log-rank test per gene, comparing patients above its median level with the rest."""
    profiles = profiles.zero_filled().join(outcomes(sample_sheet)).stored()
    joined_df = join_lookup(
        profiles.cells(), compute_gene_medians(profiles), "position"
    )
    is_high = F.col("level") > F.col("median")
    daily_counts = joined_df.groupBy("position", "follow_up_days").agg(
        F.count("*").alias("leaving"),
        F.count_if(is_high).alias("high_leaving"),
        F.count_if("deceased").alias("deaths"),
        F.count_if(is_high & F.col("deceased")).alias("high_deaths"),
    )

    at_risk_window = Window.partitionBy("position").orderBy(F.desc("follow_up_days"))
    risk_df = daily_counts.select(
        "*",
        F.sum("leaving").over(at_risk_window).alias("at_risk"),
        F.sum("high_leaving").over(at_risk_window).alias("high_at_risk"),
    )
    at_risk = risk_df.at_risk
    deaths = risk_df.deaths
    share = risk_df.high_at_risk / risk_df.at_risk
    variance = (
        deaths * share * (1 - share) * F.try_divide(at_risk - deaths, at_risk - 1)
    )
    stats = risk_df.groupBy("position").agg(
        F.sum("high_leaving").alias("high_samples"),
        F.sum("high_deaths").alias("observed"),
        F.sum(deaths * share).alias("expected"),
        F.sum(variance).alias("v"),
    )
    chi_square = ((stats.observed - stats.expected) ** 2 / stats.v).alias("chi_square")
    return stats.where(stats.v > 0).select(
        profiles.gene_at().alias("gene"),
        "high_samples",
        "observed",
        "expected",
        chi_square,
    )


def kaplan_meier(long_df: DataFrame, sample_sheet: DataFrame, gene: str) -> DataFrame:
    """Compute survival curves for the ``high`` (above the gene's median level) and ``low`` arms."""
    levels = (
        measurements(long_df)
        .groupBy("sample_id")
        .agg(gene_level_agg(gene).alias("level"))
    )
    patients = checkpoint(levels.join(outcomes(sample_sheet), "sample_id"))
    median = compute_medians(patients, [], F.col("level")).first().median
    arm = F.when(F.col("level") > F.lit(median), "high").otherwise("low")
    daily_counts = patients.groupBy(arm.alias("arm"), "follow_up_days").agg(
        F.count("*").alias("leaving"), F.count_if("deceased").alias("deaths")
    )

    window = Window.partitionBy("arm")
    at_risk = F.sum("leaving").over(window.orderBy(F.desc("follow_up_days")))
    risk_df = daily_counts.select(
        "arm", "follow_up_days", at_risk.alias("at_risk"), "deaths"
    )
    survival = F.product(1 - risk_df.deaths / risk_df.at_risk).over(
        window.orderBy("follow_up_days")
    )
    return risk_df.where(risk_df.deaths > 0).withColumn("survival", survival)
