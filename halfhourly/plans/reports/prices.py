"""Reports on the sensitivity of the imbalance price to demand and renewable share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ("national_demand", "renewable_perc")
MEASURES = ("system_buy_price", *FACTORS)


def price_sensitivity(fact_df: DataFrame) -> DataFrame:
    """Compute each factor's correlation with price and its least-squares slope per UTC month.

    Constant columns are detected by comparing min and max, since their floating-point variance
    may not be exactly zero.
    """
    prices_df = fact_df.where("system_buy_price IS NOT NULL").selectExpr(
        "trunc(settlement_date, 'month') AS month_start",
        "system_buy_price AS y",
        *FACTORS,
    )
    unpivoted_df = prices_df.unpivot(
        ["month_start", "y"], FACTORS, "driver", "x"
    ).where("x IS NOT NULL")
    pearson_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return unpivoted_df.groupBy("month_start", "driver").agg(
        F.expr("count(*) AS n"),
        F.expr(
            f"IF(min(x) < max(x) AND min(y) < max(y), {pearson_sql}, NULL) AS correlation"
        ),
        F.expr("IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
    )


def price_bands(
    fact_df: DataFrame, demand_step: int = 5000, renewable_step: int = 10
) -> DataFrame:
    """Aggregate prices and their premium over the wholesale market by demand and renewable band.

    An exact median is safe here because the input has at most one row per half hour.
    """
    demand_band_sql = f"bigint(national_demand - pmod(national_demand, {demand_step}))"
    renewable_band_sql = (
        f"bigint(renewable_perc - pmod(renewable_perc, {renewable_step}))"
    )
    banded_df = fact_df.dropna(subset=MEASURES).selectExpr(
        f"{demand_band_sql} AS demand_band",
        f"{renewable_band_sql} AS renewable_band",
        "double(system_buy_price) AS price",
        "market_price",
    )
    return banded_df.groupBy("demand_band", "renewable_band").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(price) AS avg_price"),
        F.expr("median(price) AS median_price"),
        F.expr("count_if(price < 0) AS n_negative"),
        F.expr("avg(price - market_price) AS avg_premium"),
    )
