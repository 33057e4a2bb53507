"""Reports on interconnector flows and the share of demand met by imports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.plans.staging import FLOWS


def megawatt_hours(power_sql: str) -> str:
    """Return SQL that sums half-hourly power in MW exactly, then converts the total to MWh."""
    return f"double(sum({power_sql})) / 2"


def import_share(demand_df: DataFrame) -> DataFrame:
    """Compute imported and exported energy and the import share of demand per UTC month.

    Gross imports are divided by transmission demand, which includes exports; net imports are
    divided by national demand, which doesn't.
    """
    settled_df = demand_df.where(
        "is_settled AND national_demand IS NOT NULL AND transmission_system_demand IS NOT NULL"
    )
    power_exprs = {
        "import_mwh": " + ".join(f"greatest({flow}, 0)" for flow in FLOWS),
        "export_mwh": " + ".join(f"greatest(-{flow}, 0)" for flow in FLOWS),
        "net_import_mwh": " + ".join(f"nvl({flow}, 0)" for flow in FLOWS),
        "demand_mwh": "national_demand",
        "transmission_mwh": "transmission_system_demand",
    }
    monthly_df = settled_df.groupBy(
        clock.utc_month("start_time").alias("month_start")
    ).agg(
        F.count("*").alias("n_periods"),
        *(
            F.expr(f"{megawatt_hours(sql)} AS {name}")
            for name, sql in power_exprs.items()
        ),
    )
    return monthly_df.selectExpr(
        "* EXCEPT (transmission_mwh)",
        "demand_mwh - net_import_mwh AS domestic_mwh",
        "try_divide(import_mwh, transmission_mwh) AS gross_import_share",
        "try_divide(net_import_mwh, demand_mwh) AS net_import_share",
    )


def interconnector_flows(demand_df: DataFrame) -> DataFrame:
    """Compute each interconnector's imports, exports and share of total imports per UTC month."""
    settled_df = demand_df.where("is_settled").withColumn(
        "month_start", clock.utc_month("start_time")
    )
    monthly_df = (
        settled_df.unpivot("month_start", FLOWS, "link", "flow")
        .groupBy("month_start", "link")
        .agg(
            F.expr("count(flow) AS n_reported"),
            F.expr("count_if(flow > 0) AS n_importing"),
            F.expr(f"{megawatt_hours('greatest(flow, 0)')} AS import_mwh"),
            F.expr(f"{megawatt_hours('greatest(-flow, 0)')} AS export_mwh"),
        )
    )
    total_imports = F.sum("import_mwh").over(Window.partitionBy("month_start"))
    return monthly_df.withColumn(
        "share_of_imports", F.try_divide("import_mwh", total_imports)
    )
