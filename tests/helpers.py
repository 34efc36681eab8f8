"""Builders of small landed tables for tests."""

import datetime as dt
import json

from hydroclim.sources import tables

TS = dt.datetime(2025, 12, 1, 0, 0, 0)


def site(site_id, lat=50.0, lon=-123.0, start=2012, end=2025, imerg_start=None, imerg_end=None,
         use_imerg=True, use_stations=True, radius=150.0, k=3):
    return (site_id, lat, lon, f"site {site_id}", start, end, imerg_start, imerg_end, use_imerg,
            use_stations, radius, k, TS)


def sites_df(spark, rows):
    return spark.createDataFrame(rows, tables.SITES)


def era5_df(spark, rows):
    """rows: (response_id, site_id, status, ingest_seq, body dict or text)."""
    out = []
    for rid, sid, status, seq, body in rows:
        text = body if (body is None or isinstance(body, str)) else json.dumps(body)
        out.append((rid, sid, dt.date(2020, 1, 1), dt.date(2020, 12, 31), "full", status, TS, seq, text))
    return spark.createDataFrame(out, tables.ERA5_RESPONSES)


def power_df(spark, rows):
    out = []
    for rid, sid, status, seq, body in rows:
        text = body if (body is None or isinstance(body, str)) else json.dumps(body)
        out.append((rid, sid, dt.date(2020, 1, 1), dt.date(2020, 12, 31), "full", status, TS, seq, text))
    return spark.createDataFrame(out, tables.POWER_RESPONSES)


def imerg_df(spark, rows):
    """rows: (response_id, site_id, date, product, status, ingest_seq, body)."""
    out = [(rid, sid, d, prod, 1400, 570, status, TS, seq, body) for rid, sid, d, prod, status, seq, body in rows]
    return spark.createDataFrame(out, tables.IMERG_RESPONSES)


def catalog_df(spark, rows):
    """rows: (response_id, site_id, radius_km, status, body dict or text, fetched_at)."""
    out = []
    for rid, sid, r, status, body, fetched in rows:
        text = body if (body is None or isinstance(body, str)) else json.dumps(body)
        out.append((rid, sid, r, status, fetched, text))
    return spark.createDataFrame(out, tables.CATALOG_RESPONSES)


def feature(station_id, lat, lon, name="STATION", climate_id="C1", first="1990-01-01 00:00:00",
            last="2025-12-31 00:00:00", drop=()):
    props = {"STATION_NAME": name, "PROVINCE_CODE": "BC", "LATITUDE": lat, "LONGITUDE": lon,
             "STATION_ID": station_id, "CLIMATE_ID": climate_id, "DLY_FIRST_DATE": first,
             "DLY_LAST_DATE": last}
    for k in drop:
        props.pop(k)
    return {"type": "Feature", "properties": props}


def station_file_df(spark, rows):
    """rows: (file_id, station_key, year, status, ingest_seq, body bytes)."""
    out = [(fid, key, year, status, TS, seq, body) for fid, key, year, status, seq, body in rows]
    return spark.createDataFrame(out, tables.STATION_FILES)


def csv_bytes(header, lines, bom=False):
    def q(x):
        return '"' + x + '"'
    text = ",".join(q(h) for h in header) + "\n" + "\n".join(",".join(q(v) for v in line) for line in lines) + "\n"
    data = text.encode("utf-8")
    return (b"\xef\xbb\xbf" + data) if bom else data


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def shuffled_rows(df):
    """Runs ``df`` and counts the rows that its steps deal out anew."""
    df.collect()
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind == "ShuffleExchangeExec":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        plans += [plan.children().apply(n) for n in range(plan.children().size())]
    return total
