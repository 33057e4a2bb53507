"""Builders for small test inputs. All values and URLs are synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.operators.frames import literal_table
from halfhourly.plans.staging import FLOWS
from halfhourly.sources.raw import SNAPSHOT_SCHEMA, raw_table_name
from halfhourly.sources.tables import SCHEMAS, table_path

HALF_HOUR = timedelta(minutes=30)

# (feed, received timestamp, payload). The payload is raw text or a JSON-serializable value.
Response = tuple[feeds.Feed, str, object]


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, with timezone-aware timestamps."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, preserving the DataFrame's row order."""
    return df.select(name).toArrow()[name].to_pylist()


def data(*records: object) -> dict:
    return {"data": list(records)}


def portal_data(*records: object) -> dict:
    return {"success": True, "result": {"records": list(records)}}


def span(start: str) -> dict:
    return {"from": start, "to": (at(start) + HALF_HOUR).isoformat()}


def intensity(
    start: str, forecast: object = 100, actual: object = 90, index: object = "low"
) -> dict:
    return span(start) | {
        "intensity": {"forecast": forecast, "actual": actual, "index": index}
    }


def generation_mix(**shares: object) -> dict:
    return {
        "generationmix": [
            {"fuel": fuel, "perc": share} for fuel, share in shares.items()
        ]
    }


def region(
    number: object, forecast: object = 50, name: object = "North", **shares: object
) -> dict:
    names = {"regionid": number, "dnoregion": name, "shortname": f"R{number}"}
    return (
        names
        | {"intensity": {"forecast": forecast, "index": "low"}}
        | generation_mix(**shares)
    )


def regions(start: str, *records: object) -> dict:
    return span(start) | {"regions": list(records)}


def imbalance(
    start: object, created: object, price: object, volume: object = 10
) -> dict:
    prices = {"systemBuyPrice": price, "systemSellPrice": price}
    return {
        "startTime": start,
        "createdDateTime": created,
        **prices,
        "netImbalanceVolume": volume,
    }


def trade(
    start: object, price: object, volume: object = 100, provider: object = "APXMIDP"
) -> dict:
    return {
        "startTime": start,
        "dataProvider": provider,
        "price": price,
        "volume": volume,
    }


def forecast(start: object, published: object, demand: object) -> dict:
    return {
        "startTime": start,
        "publishTime": published,
        "boundary": "N",
        "demand": demand,
    }


def outturn(start: object, published: object, demand: object) -> dict:
    demands = {
        "initialDemandOutturn": demand,
        "initialTransmissionSystemDemandOutturn": 30000,
    }
    return {"startTime": start, "publishTime": published, **demands}


def portal_record(
    day: object, period: object, indicator: object = "A", **measures: object
) -> dict:
    return {
        "SETTLEMENT_DATE": day,
        "SETTLEMENT_PERIOD": period,
        "FORECAST_ACTUAL_INDICATOR": indicator,
        "ND": 20000,
        "TSD": 25000,
        "ENGLAND_WALES_DEMAND": 18000,
        "EMBEDDED_WIND_GENERATION": 900,
        "EMBEDDED_SOLAR_GENERATION": 0,
        "SCOTTISH_TRANSFER": 2500,
        **{flow.upper(): 0 for flow in FLOWS},
        **measures,
    }


def text_of(payload: object) -> str:
    return (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )


def snapshots(spark: SparkSession, *responses: Response) -> DataFrame:
    snapshot_rows = [
        (feed.source, snapshot_id, feed.endpoint, at(received_at), text_of(payload))
        for snapshot_id, (feed, received_at, payload) in enumerate(responses, start=1)
    ]
    return literal_table(spark, snapshot_rows, SNAPSHOT_SCHEMA)


def add_file(data_dir: Path | str, name: str, new_rows: Iterable[Sequence]) -> None:
    """Append rows to an input table as a new Parquet file."""
    with duckdb.connect() as conn:
        columns = (
            SCHEMAS[name]
            .replace("timestamp", "timestamptz")
            .replace("array<int>", "int[]")
        )
        conn.sql(f"CREATE TABLE shape ({columns})")
        schema = conn.table("shape").to_arrow_table().schema
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in new_rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def add_responses(
    data_dir: Path | str, responses: Sequence[Response], first_id: int = 1
) -> None:
    """Append one file to each source's raw table, containing that source's responses."""
    for source in feeds.SOURCES:
        source_rows = [
            (
                snapshot_id,
                at(received_at),
                *([feed.endpoint] * (source != feeds.NESO)),
                text_of(payload),
            )
            for snapshot_id, (feed, received_at, payload) in enumerate(
                responses, start=first_id
            )
            if feed.source == source
        ]
        add_file(data_dir, raw_table_name(source), source_rows)


def catalog_rows() -> list[tuple]:
    """Build feed catalog rows whose URLs contain only the endpoint and request parameters."""
    routes = [
        (feed, "latest", "") for feed in feeds.FEEDS if feed.source != feeds.ELEXON
    ]
    routes += [
        (feed, "range", "/{from}/{to}")
        for feed in feeds.FEEDS
        if feed.source != feeds.NESO
    ]
    routes += [
        (feeds.PORTAL_DEMAND, year, f"/{year}") for year in ("2024", "2025", "2026")
    ]
    return [
        (
            f"{feed.endpoint}/{kind}",
            feed.source,
            feed.endpoint,
            kind,
            feed.endpoint + suffix,
        )
        for feed, kind, suffix in routes
    ]


def catalog(spark: SparkSession) -> DataFrame:
    return literal_table(spark, catalog_rows(), SCHEMAS["feed_catalog"])


def launch(
    run_id: int,
    job: str,
    start: str | None = None,
    end: str | None = None,
    *,
    now: str = "2026-07-15T10:00Z",
    endpoint: str | None = None,
    years: list | None = None,
) -> tuple:
    return run_id, job, at(now), endpoint, start, end, years


def ingest_runs(spark: SparkSession, *run_rows: tuple) -> DataFrame:
    return literal_table(spark, run_rows, SCHEMAS["ingest_runs"])


def reply(
    reply_id: int,
    url: str,
    statuses: Sequence = (200,),
    body: object = "{}",
    since: str = "2020-01-01T00:00Z",
) -> tuple:
    return (
        reply_id,
        url,
        at(since),
        list(statuses),
        None if body is None else text_of(body),
    )


def replies(spark: SparkSession, *reply_rows: tuple) -> DataFrame:
    return literal_table(spark, reply_rows, SCHEMAS["source_replies"])
