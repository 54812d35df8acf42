"""The five standard cohort reports. Column names are in French, as report consumers expect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions import ColumnOrName
from cohortwise.functions.bands import age_band
from cohortwise.functions.clinical import is_comorbid
from cohortwise.functions.rates import percent_half_up
from cohortwise.functions.risk import is_high_risk, severity

# Maximum number of ranked cities, and the minimum patient count for a city's rate to be reliable enough to rank.
CITY_RANKING_LIMIT = 15
MIN_CITY_SIZE = 10


def _size() -> Column:
    return F.count("*").alias("nb_patients")


def _rounded_percentage(condition: ColumnOrName) -> Column:
    return percent_half_up(F.count_if(condition), F.count("*"))


def _rounded_mean(name: str, decimals: int = 1) -> Column:
    return F.round(F.avg(name), decimals)


def diabetes_by_age_band(cohort: DataFrame) -> DataFrame:
    """Report diabetes prevalence for each non-empty age band, youngest first."""
    return (
        cohort.groupBy(age_band().alias("tranche_age"))
        .agg(
            _size(),
            F.count_if("diabetes").alias("nb_diabetiques"),
            _rounded_percentage("diabetes").alias("prevalence_pct"),
        )
        .orderBy("tranche_age")
    )


def prevalence_by_gender(cohort: DataFrame) -> DataFrame:
    """Report diabetes, hypertension and comorbidity prevalence by gender. Null genders form their own group."""
    return cohort.groupBy("gender").agg(
        _size(),
        _rounded_percentage("diabetes").alias("prevalence_diabete_pct"),
        _rounded_percentage("hypertension").alias("prevalence_hta_pct"),
        _rounded_percentage(is_comorbid()).alias("comorbidite_pct"),
    )


def risk_category_summary(cohort: DataFrame) -> DataFrame:
    """Report patient count, share, mean age and mean BMI per risk category, ordered from low to high risk."""
    category_stats = cohort.groupBy("risk_category").agg(
        _size(),
        _rounded_mean("age").alias("age_moyen"),
        _rounded_mean("bmi").alias("imc_moyen"),
    )
    share = percent_half_up(
        "nb_patients", F.sum("nb_patients").over(Window.partitionBy())
    )
    return category_stats.select(
        "risk_category",
        "nb_patients",
        share.alias("part_pct"),
        "age_moyen",
        "imc_moyen",
    ).orderBy(severity())


def high_risk_cities(
    cohort: DataFrame,
    limit: int = CITY_RANKING_LIMIT,
    min_patients: int = MIN_CITY_SIZE,
) -> DataFrame:
    """Return the cities with the highest rounded rate of high-risk patients, breaking ties by name (nulls last)."""
    return (
        cohort.groupBy("city")
        .agg(_size(), F.count_if(is_high_risk()).alias("nb_risque_eleve"))
        .filter(F.col("nb_patients") >= min_patients)
        .withColumn(
            "taux_risque_eleve_pct", percent_half_up("nb_risque_eleve", "nb_patients")
        )
        .orderBy(F.desc("taux_risque_eleve_pct"), F.asc_nulls_last("city"))
        .limit(limit)
    )


def clinical_means_by_risk(cohort: DataFrame) -> DataFrame:
    """Report mean systolic pressure, HbA1c and glucose per risk category. The means should increase with risk."""
    return cohort.groupBy("risk_category").agg(
        _rounded_mean("systolic_bp").alias("tension_systolique_moyenne"),
        _rounded_mean("hba1c", decimals=2).alias("hba1c_moyenne"),
        _rounded_mean("glucose").alias("glycemie_moyenne"),
    )
