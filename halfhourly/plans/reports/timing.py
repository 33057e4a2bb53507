"""Reports comparing the half hours with the lowest carbon intensity and the lowest price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.functions import clock

MEASURES = ("intensity_forecast", "intensity_actual", "market_price")
BEST_KNOWN_INTENSITY = "coalesce(intensity_actual, intensity_forecast)"

# The minimum struct identifies the best half hour, with ties broken by earliest period. Prices are
# rounded first so that floating-point error doesn't decide a tie.
_INTENSITY_SORT_KEY = "struct(intensity, settlement_period, market_price)"
_PRICE_SORT_KEY = "struct(round(market_price, 6), settlement_period, market_price)"


def greenest_vs_cheapest(fact_df: DataFrame) -> DataFrame:
    """Find each UTC day's lowest-intensity and lowest-price periods among rows with both values."""
    daily_df = _best_periods(_filter_comparable_periods(fact_df), "settlement_date")
    return daily_df.drop("greenest_price").withColumnRenamed("cheapest_price", "price")


def regional_greenest_vs_cheapest(
    regional_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Find each region's daily greenest (by its own forecast) and cheapest periods, with prices."""
    forecasts_df = regional_df.selectExpr(
        "start_time", "region_id", "intensity_forecast AS intensity"
    )
    prices_df = fact_df.select(
        "start_time", "settlement_date", "settlement_period", "market_price"
    )
    joined_df = forecasts_df.dropna().join(prices_df.dropna(), "start_time")
    return _best_periods(joined_df, "region_id", "settlement_date")


def best_windows(fact_df: DataFrame, periods: int) -> DataFrame:
    """Find each UTC day's greenest and cheapest sliding windows of ``periods`` half hours.

    Windows are keyed by their first half hour and compared on mean intensity and price. A window
    may cross midnight, but is dropped if any of its half hours lacks an intensity or a price.
    """
    if periods < 1:
        raise ValueError("a window has at least one half hour")
    exploded_df = _filter_comparable_periods(fact_df).withColumn(
        "place", F.expr(f"explode(sequence(0, {periods - 1}))")
    )
    window_start = clock.add_seconds(
        "start_time", F.col("place") * -clock.SECONDS_PER_HALF_HOUR
    )
    windows_df = exploded_df.groupBy(window_start.alias("start_time")).agg(
        F.count("*").alias("n_members"),
        F.avg("intensity").alias("intensity"),
        F.avg("market_price").alias("market_price"),
    )
    complete_df = windows_df.where(F.col("n_members") == periods).select(
        "*", *clock.settlement_columns()
    )
    return _best_periods(complete_df, "settlement_date").withColumnRenamed(
        "n_periods", "n_windows"
    )


def time_of_day_profile(fact_df: DataFrame) -> DataFrame:
    """Compute mean intensity and price, and count daily minima, per month and settlement period."""

    def is_daily_min(sort_key: str):
        return F.expr(sort_key) == F.min(F.expr(sort_key)).over(
            Window.partitionBy("settlement_date")
        )

    flagged_df = _filter_comparable_periods(fact_df).withColumns(
        {
            "is_greenest": is_daily_min(_INTENSITY_SORT_KEY),
            "is_cheapest": is_daily_min(_PRICE_SORT_KEY),
        }
    )
    month_start = F.trunc("settlement_date", "month").alias("month_start")
    return flagged_df.groupBy(month_start, "settlement_period").agg(
        F.count("*").alias("n_days"),
        F.avg("intensity").alias("avg_intensity"),
        F.avg("market_price").alias("avg_market_price"),
        F.count_if("is_greenest").alias("days_greenest"),
        F.count_if("is_cheapest").alias("days_cheapest"),
    )


def _filter_comparable_periods(fact_df: DataFrame) -> DataFrame:
    df = fact_df.withColumn("intensity", F.expr(BEST_KNOWN_INTENSITY))
    return df.where("intensity IS NOT NULL AND market_price IS NOT NULL")


def _best_periods(df: DataFrame, *group_cols: str) -> DataFrame:
    best_df = df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_periods"),
        F.expr(f"min({_INTENSITY_SORT_KEY}) AS greenest"),
        F.expr(f"min({_PRICE_SORT_KEY}) AS cheapest"),
    )
    return best_df.selectExpr(
        *group_cols,
        "n_periods",
        "greenest.settlement_period AS greenest_period",
        "greenest.intensity AS intensity",
        "cheapest.settlement_period AS cheapest_period",
        "greenest.market_price AS greenest_price",
        "cheapest.market_price AS cheapest_price",
        "greenest.settlement_period = cheapest.settlement_period AS is_same",
    )
