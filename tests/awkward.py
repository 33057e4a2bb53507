"""Small input tables covering edge cases. All data, including malformed records, is synthetic."""

from pathlib import Path

from halfhourly import feeds
from halfhourly.feeds import (
    DEMAND_FORECAST,
    DEMAND_OUTTURN,
    GENERATION,
    IMBALANCE,
    MARKET_INDEX,
    NATIONAL,
    PORTAL_DEMAND,
    REGIONAL,
)
from tests import samples
from tests.samples import (
    data,
    forecast,
    imbalance,
    intensity,
    launch,
    generation_mix,
    outturn,
    portal_record,
    portal_data,
    region,
    regions,
    reply,
    span,
    trade,
)

# Half-hour periods around the autumn DST transition, then distant and unaligned timestamps.
T0, T1, T2, T3 = (
    f"2024-10-27T{time}Z" for time in ("00:00", "00:30", "01:00", "01:30")
)
T2_IN_SUMMER_TIME = "2024-10-27T02:00:00+01:00"
DECEMBER = "2024-12-01T12:00Z"
OFF_GRID = "2024-10-27T01:07:30.25Z"
BEFORE_CALENDAR = "2023-12-31T23:30Z"
AUTUMN, SPRING = "2024-10-27", "2025-03-30"
DST_EVE = "2024-10-25T20:00Z"
EARLY = "2024-10-27T03:00Z"
LATE = "2024-10-30T00:00Z"
LATEST = "2024-12-20T09:59:59.999999Z"

RESPONSES = [
    (
        NATIONAL,
        EARLY,
        data(intensity(T0), intensity(T1, 80, None), intensity(T2, 70, 0)),
    ),
    (
        NATIONAL,
        EARLY,
        data(intensity(T0), intensity(T0, 100, 90, "é"), None, 5, "text", [1]),
    ),
    (
        NATIONAL,
        LATE,
        data(intensity(T2_IN_SUMMER_TIME, "938", -1, "LOW "), intensity(T3, 1.0)),
    ),
    (
        NATIONAL,
        LATE,
        data(intensity(OFF_GRID, index=7), intensity(BEFORE_CALENDAR, index=True)),
    ),
    (NATIONAL, LATEST, data(intensity(DECEMBER), intensity(T2, 70, 0))),
    (NATIONAL, LATEST, data(span(T3) | {"intensity": 3})),
    (
        NATIONAL,
        LATEST,
        data(intensity(T0, 2**31), intensity(T0) | {"from": "2024-02-30T00:00Z"}),
    ),
    (NATIONAL, LATEST, {"data": intensity(T0, 1, 1)}),
    (NATIONAL, LATEST, samples.text_of(data(intensity(T0, 2, 2))) + "]"),
    (NATIONAL, LATEST, [data(intensity(T0, 3, 3))]),
    (NATIONAL, LATEST, {"DATA": [intensity(T0, 4, 4)]}),
    *(
        (NATIONAL, LATE, text)
        for text in ("", "null", '"text"', '{"data": null}', '{"data": [')
    ),
    (NATIONAL, LATE, ' {"b": 1,\r\n"data": [], "a": "\\"é\\\\"} '),
    (NATIONAL, LATE, '{"a":"\\"\\u00e9\\\\","b":1,"data":[]}'),
    (feeds.Feed(feeds.CARBON, "National "), LATEST, data(intensity(T0, 5, 5))),
    (feeds.Feed(feeds.CARBON, "imbalance"), LATEST, data(imbalance(T0, LATEST, 999))),
    (GENERATION, EARLY, {"data": span(T0) | generation_mix(wind=60.5, gas=39.5)}),
    (
        GENERATION,
        EARLY,
        data(
            span(T1) | generation_mix(gas=100),
            span(T2) | generation_mix(WIND=30, solar=None),
        ),
    ),
    (
        GENERATION,
        LATE,
        data(
            span(T0) | generation_mix(hydro="100.1", gas="n/a"),
            span(T3) | generation_mix(),
        ),
    ),
    (
        GENERATION,
        LATE,
        data(span(T3) | {"generationmix": [None, {"perc": -1}]}, span(T3)),
    ),
    (
        GENERATION,
        LATEST,
        data(span(DECEMBER) | generation_mix(wind="1.00000050", solar="25e-1")),
    ),
    (GENERATION, LATEST, {"data": "unavailable"}),
    (
        REGIONAL,
        EARLY,
        data(regions(T0, region(1, 20, wind=95), region(2, 20), region(3, None))),
    ),
    (
        REGIONAL,
        EARLY,
        data(regions(T0, region(4, 30, gas=100), region("x", wind=1, gas=2), None)),
    ),
    (
        REGIONAL,
        LATE,
        data(regions(T2, region(1, 10, "Tŵr", wind=None), region(2, "?", wind=4))),
    ),
    (
        REGIONAL,
        LATE,
        data(regions(T3, region(1, 10, None)), span(T1) | {"regions": region(1)}),
    ),
    (
        REGIONAL,
        LATE,
        data(regions(T1, region(1, wind=5, gas=9)) | {"to": "2024-10-27T01:00"}),
    ),
    (IMBALANCE, EARLY, data(imbalance(T0, T1, -12.5), imbalance(T1, T2, 50))),
    (IMBALANCE, EARLY, data(imbalance(T2, None, 7), imbalance(None, T3, 1))),
    (IMBALANCE, LATE, data(imbalance(T0, EARLY, 20), imbalance(T1, EARLY, 50))),
    (
        IMBALANCE,
        LATE,
        data(imbalance(T0, LATE, -12.5), imbalance(T0, LATE, None), None),
    ),
    (
        IMBALANCE,
        LATEST,
        data(imbalance(T0, T1, 1), imbalance(T1, DECEMBER, None, None)),
    ),
    (IMBALANCE, LATEST, data(imbalance(T3, T3, True), imbalance(T3, T3, 1e12))),
    (
        IMBALANCE,
        LATEST,
        data(imbalance(DECEMBER, LATEST, "80.5"), imbalance(T3, T3, {"gbp": 1})),
    ),
    (
        MARKET_INDEX,
        EARLY,
        data(trade(T0, 70.25), trade(T0, 0, 0, "N2EXMIDP"), trade(T1, 0, 0)),
    ),
    (
        MARKET_INDEX,
        LATE,
        data(trade(T1, -5), trade(T2, -5, 3), trade(T2, None, 9, "N2EXMIDP")),
    ),
    (
        MARKET_INDEX,
        LATE,
        data(trade(T3, 9, 0), trade(T3, 8, 5, None), trade(OFF_GRID, -99)),
    ),
    (
        MARKET_INDEX,
        LATEST,
        data(trade(DECEMBER, 10, 1), trade(DECEMBER, 20, 2, "apxmidp")),
    ),
    (
        DEMAND_FORECAST,
        EARLY,
        data(forecast(T2, DST_EVE, 21000), forecast(T2, T0, 20500)),
    ),
    (DEMAND_FORECAST, EARLY, data(forecast(T2, "2024-10-27T00:00:00.000001Z", 1))),
    (DEMAND_FORECAST, EARLY, data(forecast(T2, T1, None), forecast(T3, DST_EVE, 1))),
    (DEMAND_FORECAST, LATE, data(forecast(T2, OFF_GRID, 20100), forecast(T0, None, 5))),
    (
        DEMAND_FORECAST,
        LATE,
        data(forecast(T0, DST_EVE, 19000), forecast(T1, DST_EVE, 10)),
    ),
    (
        DEMAND_OUTTURN,
        EARLY,
        data(outturn(T0, T1, 19999.5), outturn(T1, T2, 0), outturn(T3, T3, 5)),
    ),
    (DEMAND_OUTTURN, LATE, data(outturn(T2, EARLY, 20000), outturn(T3, EARLY, None))),
    (DEMAND_OUTTURN, LATEST, data(outturn(T2, T3, 1), outturn(DECEMBER, None, -1))),
    (
        PORTAL_DEMAND,
        EARLY,
        portal_data(portal_record(AUTUMN, 3, "F", ND=0), portal_record(AUTUMN, 5, "F")),
    ),
    (
        PORTAL_DEMAND,
        LATE,
        portal_data(portal_record("27-OCT-2024", "3", IFA_FLOW=500, NSL_FLOW=-200)),
    ),
    (
        PORTAL_DEMAND,
        LATE,
        portal_data(portal_record("2024-10-27T00:00:00", 4, None, GREENLINK_FLOW=None)),
    ),
    (
        PORTAL_DEMAND,
        LATEST,
        portal_data(portal_record(AUTUMN, 3, "F"), portal_record(AUTUMN, 6, "a")),
    ),
    (
        PORTAL_DEMAND,
        LATEST,
        portal_data(portal_record(SPRING, 47), portal_record(SPRING, 0, TSD=None)),
    ),
    (
        PORTAL_DEMAND,
        LATEST,
        portal_data(portal_record("31-FEB-2025", 1), portal_record(SPRING, None), None),
    ),
    (PORTAL_DEMAND, LATEST, portal_data(portal_record("2025-04-02", 1, ND="12,5"))),
    (PORTAL_DEMAND, LATEST, {"result": {"records": portal_record(SPRING, 1)}}),
    (PORTAL_DEMAND, LATEST, data(portal_record(SPRING, 2))),
]
# Duplicate some responses, with timestamps both before and after newer revisions.
RESPONSES += [(feed, DST_EVE, payload) for feed, _, payload in RESPONSES[::3]]
RESPONSES += [(feed, DECEMBER, payload) for feed, _, payload in RESPONSES[::7]]

RECEIVED = "2024-12-21T00:30:00.5+01:00"
UNUSUAL_ENDPOINTS = ("", "Imbalance ", "a/%2F=:*", "é", "0-other", "x" * 300)
ENVELOPES = [
    (received_at, source, endpoint, payload and samples.text_of(payload))
    for received_at, source, endpoint, payload in [
        (
            RECEIVED,
            "elexon",
            "imbalance",
            data(imbalance(T1, LATEST, 3), imbalance(T3, T3, 4)),
        ),
        (
            RECEIVED,
            "elexon",
            "imbalance",
            data(imbalance(T1, LATEST, 3), imbalance(T3, T3, 4)),
        ),
        (
            RECEIVED,
            "elexon",
            "imbalance",
            data(imbalance(T0, T1, 77), imbalance(T2, T3, "n/a")),
        ),
        (LATEST, "elexon", "imbalance", data(imbalance(DECEMBER, LATEST, 80.5))),
        (RECEIVED, "carbon_intensity", "national", data(intensity(T0, None, None))),
        (RECEIVED, "neso", None, portal_data(portal_record(AUTUMN, 5))),
        (RECEIVED, "neso", "anything", "null"),
        *((RECEIVED, "elexon", name, "[]") for name in UNUSUAL_ENDPOINTS),
        *(
            (RECEIVED, source, "national", "{}")
            for source in (None, "ELEXON", "weather")
        ),
        *(
            (time, "neso", None, "{}")
            for time in (None, "shortly", "2024-12-21T00:30:00")
        ),
        *((RECEIVED, "neso", None, text) for text in (None, "", "<html>", "{} {}")),
        (RECEIVED, "elexon", None, "{}"),
    ]
]

NOW = "2024-10-26T23:10:59.9Z"
INGEST_RUNS = [
    launch(1, "carbon_latest", "ignored", "too", now=NOW),
    launch(2, "carbon_latest", now=LATEST),
    launch(3, "elexon_latest", now=NOW, endpoint="ignored"),
    launch(4, "neso_latest", now=LATEST),
    launch(5, "carbon_sweep", now="2024-10-28T00:15Z"),
    launch(6, "elexon_sweep_interim", now=NOW),
    launch(7, "elexon_sweep_initial", now=NOW),
    launch(
        8, "carbon_backfill", "2024-10-20T00:00+01:00", "2024-11-02T23:00:00.000001Z"
    ),
    launch(9, "carbon_backfill", T2, T2_IN_SUMMER_TIME),
    launch(10, "carbon_backfill", "2024-10-27T01:00:00.5Z", T2),
    launch(11, "carbon_backfill", "2024-10-27T01:00", None),
    launch(12, "carbon_backfill", now="2024-01-09T00:00Z"),
    launch(13, "carbon_backfill", now="2023-01-09T00:00Z"),
    launch(14, "elexon_backfill", "2024-10-21", "2024-10-27"),
    launch(15, "elexon_backfill", "2024-10-28", "2024-10-27"),
    launch(16, "demand_backfill", "2025-03-30", None, now="2025-03-30T23:30Z"),
    launch(17, "demand_backfill", None, "2024-02-30"),
    launch(18, "neso_backfill", years=[2025, 2025, None, 2024]),
    launch(19, "neso_backfill", years=[]),
    launch(20, "neso_backfill", years=[1999]),
    launch(21, "elexon_range", T2, T2, endpoint="market-index"),
    launch(22, "elexon_range", "2024-01-01", "2024-12-31", endpoint="demand-outturn"),
    launch(
        23, "elexon_range", "2024-10-26", "2024-10-27", endpoint="imbalance", now=LATEST
    ),
    launch(24, "elexon_range", "2024-10-26", "2024-10-27", endpoint="demand-forecast"),
    launch(25, "elexon_range", None, "2024-10-27", endpoint="imbalance"),
    launch(26, "elexon_range", T0, T1),
    launch(27, "elexon_range", T0, T1, endpoint=""),
    launch(28, "elexon_range", T0, T1, endpoint="national"),
    launch(29, "Carbon_Latest"),
]

REPLIES = [
    reply(
        1,
        "generation",
        [503, None, 429, 302],
        {"data": span(T3) | generation_mix(wind=40)},
    ),
    reply(2, "national", [500, 500, 500, 500, 200]),
    reply(4, "national", body=data(intensity(T1, 6, 6)), since=LATEST),
    reply(3, "national", [400], since=LATEST),
    reply(5, "national", since="2024-10-26T23:40:59.9Z"),
    reply(6, "regional", body=None),
    reply(7, "demand", []),
    reply(8, "demand/2024", [0, 403, 200]),
    reply(9, "demand/2025", body=portal_data(portal_record("2025-01-01", 1, None))),
    reply(10, "imbalance/2024-10-26/2024-10-26", body=data(imbalance(DST_EVE, T0, 33))),
    reply(11, "imbalance/2024-10-27/2024-10-27", body='{"data": []} and more'),
]

LOG_LINES = [
    f"{T0},neso,ok,1.5,",
    f"{T0},neso,ok,1.5,",
    f'{T1},neso,error,30,Timeout("no answer, twice") «again»',
    f"{EARLY},neso,ok,007,\r",
    f"{T2_IN_SUMMER_TIME},NESO ,error,2,first line\nsecond line",
    *(
        f"{T0},elexon,ok,{duration},"
        for duration in ("", "1.", ".5", "-1", "1e3", "٣", " 1")
    ),
    *(
        f"{T0},elexon,OK,1,",
        f"{T0},,ok,1,",
        f"{T0},elexon,ok,1",
        "time,source,status,seconds,",
        "",
    ),
]


def write_tables(data_dir: Path) -> str:
    samples.add_responses(data_dir, RESPONSES)
    samples.add_file(data_dir, "fetch_envelopes", ENVELOPES)
    samples.add_file(data_dir, "ingest_runs", INGEST_RUNS)
    samples.add_file(data_dir, "feed_catalog", samples.catalog_rows())
    samples.add_file(data_dir, "source_replies", REPLIES)
    samples.add_file(data_dir, "probe_log", [(line,) for line in LOG_LINES])
    return str(data_dir)
