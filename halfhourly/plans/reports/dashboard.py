"""Summaries of the fact table by day, month and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.plans.reports import timing
from halfhourly.plans.reports.imports import megawatt_hours

MEASURES = (*timing.MEASURES, "renewable_perc", "system_buy_price", "national_demand")


def rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up to UTC day, month and year grains in one aggregation, skipping all-null rows."""
    stacked_df = fact_df.dropna(how="all", subset=MEASURES).selectExpr(
        "*",
        """stack(
            3,
            'day', settlement_date,
            'month', trunc(settlement_date, 'month'),
            'year', trunc(settlement_date, 'year')
        ) AS (grain, first_date)""",
    )
    return stacked_df.groupBy("grain", "first_date").agg(
        F.expr("count(*) AS n_periods"),
        F.expr(f"avg({timing.BEST_KNOWN_INTENSITY}) AS avg_intensity"),
        F.expr("avg(double(renewable_perc)) AS avg_renewable_perc"),
        F.expr("avg(market_price) AS avg_market_price"),
        F.expr("avg(double(system_buy_price)) AS avg_system_buy_price"),
        F.expr(f"{megawatt_hours('national_demand')} AS demand_mwh"),
        F.expr("max(national_demand) AS peak_demand"),
    )
