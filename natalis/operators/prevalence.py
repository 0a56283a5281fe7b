"""Low-birth-weight prevalence: normalization, rates and their summaries.

The rates are additive (low births and all births), so every aggregation is a
partial aggregate before the shuffle: a municipality holding a large share of
the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.functions.registry import (
    format_percent,
    low_weight_flag,
    nan_to_null,
    parse_packed_date,
    percent,
    region_of_state,
    round_half_even,
    state_abbreviation,
    state_code,
    state_name,
    two_decimals_text,
)


def normalize_births(df: DataFrame) -> DataFrame:
    """Reduce registry rows to age, race, date, state, year, weight and region."""
    uf = state_code("CODMUNNASC")
    date = parse_packed_date("DTNASC")
    return df.select(
        "record_id",
        nan_to_null("IDADEMAE").alias("IDADEMAE"),
        nan_to_null("RACACORMAE").alias("RACACORMAE"),
        date.alias("birth_date"),
        uf.alias("UF"),
        F.year(date).alias("ANO"),
        nan_to_null("PESO").alias("PESO"),
        region_of_state(uf).alias("REGIAO"),
        state_abbreviation(uf).alias("ESTADO"),
    )


def with_birth_date(df: DataFrame) -> DataFrame:
    date = parse_packed_date("DTNASC")
    return df.select("record_id", "DTNASC", date.alias("birth_date"), F.year(date).alias("birth_year"))


def with_state_attributes(df: DataFrame) -> DataFrame:
    uf = state_code("CODMUNNASC")
    return df.select(
        "record_id",
        uf.alias("UF"),
        region_of_state(uf).alias("region"),
        state_abbreviation(uf).alias("abbreviation"),
        state_name(uf).alias("state_name"),
    )


def rate_columns(low: Column, births: Column, text_name: str = "AVG_BAIXO_PESO"):
    rate = percent(low, births)
    return [births.alias("births"), rate.alias("rate"), two_decimals_text(rate).alias(text_name)]


def yearly_rates(births: DataFrame, *group_cols: str, text_name: str = "AVG_BAIXO_PESO") -> DataFrame:
    """Rate of low weight (weight <= 2,500 g, zero included) per group.

    Null or NaN weight counts as a birth but not as low. ``rate`` is
    100 x low / births; ``text_name`` holds it with two decimals.
    """
    agg = births.groupBy(*group_cols).agg(
        F.sum(low_weight_flag("PESO", inclusive=True)).alias("_low"),
        F.count(F.lit(1)).alias("_births"),
    )
    return agg.select(*group_cols, *rate_columns(F.col("_low"), F.col("_births"), text_name))


def birth_marks(rows: DataFrame) -> DataFrame:
    """What each record adds to the rates: its birth year, state number and low-weight flag.

    ``rows`` are registry rows, copies included. Dates and municipality codes become
    numbers before copies are dropped: with columns of fixed width only, that is a hash
    aggregate, while texts would make Spark sort the registry.
    """
    uf = state_code("CODMUNNASC")
    # 99 is the registry's unknown state; codes that are no numbers are as unknown.
    number = F.when(uf.isNotNull(), F.coalesce(uf.try_cast("int"), F.lit(99)))
    return rows.select(
        "record_id", F.year(parse_packed_date("DTNASC")).alias("ANO"), number.alias("_uf"),
        low_weight_flag("PESO", inclusive=True).alias("_low"),
    ).dropDuplicates(["record_id"])


def birth_counts(rows: DataFrame) -> DataFrame:
    """Births and low weights per year and state, each record counted once."""
    code = F.lpad(F.col("_uf").cast("string"), 2, "0")
    return birth_marks(rows).groupBy("ANO", "_uf").agg(F.sum("_low").alias("_low"), F.count(F.lit(1)).alias("_births")).select(
        "ANO", region_of_state(code).alias("REGIAO"), state_abbreviation(code).alias("ESTADO"), "_low", "_births")


def rates_of_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """The rates of ``yearly_rates`` from the small table of ``birth_counts``."""
    agg = counts.groupBy(*group_cols).agg(F.sum("_low").alias("_low"), F.sum("_births").alias("_births"))
    return agg.select(*group_cols, *rate_columns(F.col("_low"), F.col("_births")))


def rate_summaries(counts: DataFrame) -> DataFrame:
    """The three published summaries from ``birth_counts``: by year, year and region,
    year and state. One grouping-sets aggregate, told apart by ``level``.
    """
    agg = (
        counts.groupingSets(
            [["ANO"], ["ANO", "REGIAO"], ["ANO", "ESTADO"]], "ANO", "REGIAO", "ESTADO"
        )
        .agg(
            F.sum("_low").alias("_low"),
            F.sum("_births").alias("_births"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 3, F.lit("year"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .otherwise(F.lit("state"))
    )
    grp = F.when(F.col("_gid") == 1, F.col("REGIAO")).when(F.col("_gid") == 2, F.col("ESTADO"))
    return agg.select(
        level.alias("level"),
        F.col("ANO").alias("year"),
        grp.alias("grp"),
        *rate_columns(F.col("_low"), F.col("_births"), "rate_text"),
    )


def series_extremes(yearly: DataFrame, year_col: str = "ANO", value_col: str = "value") -> DataFrame:
    """Year and value of the lowest and highest rate; a tie goes to the latest year.

    ``yearly`` holds ``year_col`` and ``value_col`` (non-null years only).
    """
    agg = yearly.agg(
        F.min_by(F.struct(F.col(year_col), F.col(value_col)), F.struct(F.col(value_col), -F.col(year_col))).alias("lo"),
        F.max_by(F.struct(F.col(year_col), F.col(value_col)), F.struct(F.col(value_col), F.col(year_col))).alias("hi"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("lowest").alias("kind"), F.col("lo")[year_col].alias(year_col), F.col("lo")[value_col].alias(value_col)),
                F.struct(F.lit("highest").alias("kind"), F.col("hi")[year_col].alias(year_col), F.col("hi")[value_col].alias(value_col)),
            )
        )
    )


def rate_classes(rates: DataFrame, year_col: str, rate_col: str, n_classes: int = 6) -> DataFrame:
    """Equal-width classes 1..n between each year's lowest and highest rate.

    class = 1 + floor(n x (rate - lo) / (hi - lo)), limited to n so the highest
    rate is in class n; a year whose rates are all equal is class 1. The window
    is partitioned by year, over a summary of at most one row per state.
    """
    w = Window.partitionBy(year_col)
    lo = F.min(rate_col).over(w)
    hi = F.max(rate_col).over(w)
    cls = F.when(
        hi == lo, F.lit(1)
    ).otherwise(F.least(F.lit(n_classes), F.lit(1) + F.floor(F.lit(float(n_classes)) * (F.col(rate_col) - lo) / (hi - lo)).cast("int")))
    return rates.withColumn("rate_class", F.when(F.col(rate_col).isNotNull(), cls).cast("int"))


def sort_with_position(df: DataFrame, *order: Column) -> DataFrame:
    """Sort a small summary and number its rows from 1.

    The numbering window has no partition, so this is for bounded summaries
    (one row per year and state), not fact tables.
    """
    w = Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("bigint"))


def rounded_percents(low: Column, births: Column) -> list[Column]:
    """The two roundings the reports use for a share x = low / births."""
    x = low.cast("double") / births
    pct2 = round_half_even(F.lit(100.0) * x, 2)
    pct3 = F.lit(100.0) * round_half_even(x, 3)
    return [pct2.alias("pct2"), pct3.alias("pct3"), format_percent(pct2, with_sign=True).alias("text2")]
