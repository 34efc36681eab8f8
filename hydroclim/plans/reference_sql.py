"""Reference SQL (DuckDB dialect) stating what the named queries return.

The statements read the landed tables as views named after the tables
(``sites``, ``era5_responses``, ...) and recompute each query's rows in a
second engine, from the same rules, as a test of the Spark plans: the tests
run both and compare the rows. Shared steps are common table expressions;
every statement carries the whole chain, and DuckDB evaluates only the parts
a statement uses.

Known simplifications of this second implementation, which the test data
respect: station CSV fields are read by splitting on ``","`` (every field
quoted), non-ASCII bytes of station files stay escaped (they occur only in
names and units, never in the header words or numbers that are read), and
ties in landing order are broken by ``ingest_seq`` alone (it is unique).
"""

from __future__ import annotations

from hydroclim import config
from hydroclim.operators.studies import GAUGE_PAIRS, SNOW_SOURCES
from hydroclim.sources.era5 import ERA5_FIELDS
from hydroclim.sources.power import POWER_PARAMETERS
from hydroclim.sources.registry import (GROUPS, MERGED_VARIABLES, POSITION, PRECIP_SOURCES,
                                        RECOMMENDED, SOIL_LAYERS, SOURCE, SOURCE_LABEL,
                                        SUMMARY_VARIABLES, UNIT)
from hydroclim.sources.station_csv import STATION_MEASURES

AS_OF = f"DATE '{config.DEFAULT_AS_OF.isoformat()}'"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def _case(col: str, mapping: dict) -> str:
    def lit(v):
        if isinstance(v, bool):
            return "TRUE" if v else "FALSE"
        if isinstance(v, (int, float)):
            return str(v)
        return "'" + str(v).replace("'", "''") + "'"
    return "CASE " + " ".join(f"WHEN {col} = {lit(k)} THEN {lit(v)}" for k, v in mapping.items()) + " END"


def _list(names) -> str:
    return ", ".join(names)


_ERA5_VARS = list(ERA5_FIELDS.values())
_POWER_VARS = list(POWER_PARAMETERS.values())
_STATION_VARS = list(STATION_MEASURES.values())
_FALLBACK = {"temp_mean": "_pw_temp_mean", "temp_max": "_pw_temp_max", "temp_min": "_pw_temp_min",
             "wind_max": "_pw_wind_max", "solar_rad": "_pw_solar_rad"}


_PAIRS = [f"struct_pack(variable := '{v}', value := CAST({v} AS DOUBLE))" for v in MERGED_VARIABLES]


def _ctes() -> list[tuple[str, str]]:
    c: list[tuple[str, str]] = []

    # ---------------------------------------------------------------- ERA5
    arrays = ",\n".join(f"CAST(json_extract(d, '$.{f}') AS DOUBLE[]) AS a_{v}" for f, v in ERA5_FIELDS.items())
    c.append(("era5_arr", f"""
        SELECT response_id, site_id, ingest_seq,
               CAST(json_extract(d, '$.time') AS VARCHAR[]) AS t,
               list_contains(json_keys(d), 'temperature_2m_mean') AS has_mean,
               {arrays}
        FROM (SELECT response_id, site_id, ingest_seq, json_extract(body, '$.daily') AS d
              FROM era5_responses
              WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') x
        WHERE json_type(d) = 'OBJECT'"""))
    vals = ",\n".join(f"{_nan_null(f'a_{v}[i]')} AS {v}" for v in _ERA5_VARS)
    c.append(("era5_rows", f"""
        SELECT response_id, CAST(i - 1 AS INTEGER) AS pos, site_id, ingest_seq,
               TRY_CAST(t[i] AS DATE) AS date, {vals}, has_mean
        FROM (SELECT *, unnest(range(1, len(t) + 1)) AS i FROM era5_arr) y"""))
    c.append(("era5_ranked", """
        SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY ingest_seq, response_id, pos) AS rn,
               count(*) OVER (PARTITION BY site_id, date) AS n_candidates,
               bool_or(has_mean) OVER (PARTITION BY site_id) AS site_mean
        FROM era5_rows"""))
    era5_cols = ", ".join(
        "CASE WHEN site_mean THEN temp_mean ELSE (temp_max + temp_min) / 2 END AS temp_mean" if v == "temp_mean"
        else v for v in _ERA5_VARS)
    c.append(("era5_daily", f"SELECT site_id, date, {era5_cols} FROM era5_ranked WHERE rn = 1"))

    # --------------------------------------------------------------- POWER
    maps = ",\n".join(f"CAST(json_extract(p, '$.{k}') AS MAP(VARCHAR, DOUBLE)) AS m_{k}" for k in POWER_PARAMETERS)
    c.append(("power_maps", f"""
        SELECT response_id, site_id, ingest_seq, {maps}
        FROM (SELECT response_id, site_id, ingest_seq, json_extract(body, '$.properties.parameter') AS p
              FROM power_responses
              WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') x
        WHERE json_type(p) = 'OBJECT'"""))
    keys = ", ".join(f"coalesce(map_keys(m_{k}), []::VARCHAR[])" for k in POWER_PARAMETERS)
    c.append(("power_keys", f"""
        SELECT DISTINCT response_id, k
        FROM (SELECT response_id, unnest(list_concat({keys})) AS k FROM power_maps) x"""))

    def pw(k, v):
        x = f"m_{k}[k]"
        clean = f"CASE WHEN {x} = {config.POWER_SENTINEL} OR isnan({x}) THEN NULL ELSE {x} END"
        return f"({clean}) * 10.0 AS {v}" if v == "pressure" else f"{clean} AS {v}"
    c.append(("power_rows", f"""
        SELECT m.response_id, m.site_id, m.ingest_seq, CAST(TRY_STRPTIME(k, '%Y%m%d') AS DATE) AS date,
               {", ".join(pw(k, v) for k, v in POWER_PARAMETERS.items())}
        FROM power_maps m JOIN power_keys pk ON m.response_id = pk.response_id"""))
    c.append(("power_daily", f"""
        SELECT site_id, date, {_list(_POWER_VARS)}
        FROM (SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY ingest_seq, response_id) AS rn
              FROM power_rows) x
        WHERE rn = 1"""))

    # --------------------------------------------------------------- IMERG
    c.append(("imerg_rows", f"""
        SELECT response_id, site_id, request_date AS date, product, ingest_seq, lat_idx, lon_idx,
          CASE WHEN status = 200 AND body IS NOT NULL AND NOT contains(lower(left(body, 200)), '<html') THEN
            list_filter(
              list_transform(
                list_filter(
                  list_transform(string_split_regex(body, '\\r?\\n'),
                                 lambda l: regexp_replace(l, '^\\s+|\\s+$', '', 'g')),
                  lambda l: NOT starts_with(l, 'Dataset') AND contains(lower(l), 'precipitation')
                            AND contains(l, ',') AND NOT contains(l, '.lat,') AND NOT contains(l, '.lon,')
                            AND NOT contains(l, '.time,')),
                lambda l: CASE WHEN regexp_matches(trim(regexp_extract(l, ',([^,]*)$', 1)), '{NUMBER}')
                               THEN {_nan_null("TRY_CAST(trim(regexp_extract(l, ',([^,]*)$', 1)) AS DOUBLE)")}
                          END),
              lambda v: v >= 0)[1]
          END AS precip_imerg
        FROM imerg_responses"""))
    c.append(("imerg_daily", """
        SELECT site_id, date,
               arg_min(precip_imerg, ingest_seq) FILTER (WHERE precip_imerg IS NOT NULL) AS precip_imerg,
               coalesce(arg_min(product, ingest_seq) FILTER (WHERE precip_imerg IS NOT NULL),
                        arg_min(product, ingest_seq)) AS product,
               count(*) AS n_attempts
        FROM imerg_rows GROUP BY site_id, date"""))

    # ------------------------------------------------------------- catalog
    c.append(("catalog_feats", """
        SELECT response_id, site_id, radius_km, fetched_at, CAST(i - 1 AS INTEGER) AS feature_pos,
               json_extract(fs[i], '$.properties') AS p
        FROM (SELECT *, unnest(range(1, len(fs) + 1)) AS i
              FROM (SELECT *, CAST(json_extract(body, '$.features') AS JSON[]) AS fs
                    FROM catalog_responses
                    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                      AND json_type(json_extract(body, '$.features')) = 'ARRAY') x) y"""))
    c.append(("catalog_rows", """
        SELECT response_id, feature_pos, site_id, radius_km, fetched_at,
               CASE WHEN trim(json_extract_string(p, '$.STATION_ID')) <> ''
                         AND coalesce(TRY_CAST(trim(json_extract_string(p, '$.STATION_ID')) AS DOUBLE), 1) <> 0
                    THEN trim(json_extract_string(p, '$.STATION_ID'))
                    WHEN json_extract_string(p, '$.CLIMATE_ID') <> '' THEN json_extract_string(p, '$.CLIMATE_ID')
               END AS station_id,
               CASE WHEN json_exists(p, '$.STATION_NAME') THEN json_extract_string(p, '$.STATION_NAME')
                    ELSE 'Unknown' END AS name,
               CASE WHEN json_exists(p, '$.CLIMATE_ID') THEN json_extract_string(p, '$.CLIMATE_ID')
                    ELSE '' END AS climate_id,
               TRY_CAST(json_extract_string(p, '$.LATITUDE') AS DOUBLE) AS lat,
               TRY_CAST(json_extract_string(p, '$.LONGITUDE') AS DOUBLE) AS lon,
               TRY_CAST(left(json_extract_string(p, '$.DLY_FIRST_DATE'), 10) AS DATE) AS first_date,
               TRY_CAST(left(json_extract_string(p, '$.DLY_LAST_DATE'), 10) AS DATE) AS last_date
        FROM catalog_feats"""))
    c.append(("catalog_valid", """
        SELECT *, coalesce(first_date IS NOT NULL AND last_date IS NOT NULL AND lat IS NOT NULL
                           AND lon IS NOT NULL AND station_id IS NOT NULL, FALSE) AS valid
        FROM catalog_rows"""))
    c.append(("stations_dim", """
        SELECT station_id, name, climate_id, lat, lon, first_date, last_date
        FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                           ORDER BY fetched_at DESC, response_id DESC, feature_pos) AS rn
              FROM catalog_valid WHERE valid) x
        WHERE rn = 1"""))

    # ------------------------------------------------------- station files
    c.append(("station_text", """
        SELECT file_id, station_key, year, status, ingest_seq,
               regexp_replace(replace(replace(replace(CAST(body AS VARCHAR), '\\x22', '"'), '\\x0A', chr(10)),
                                      '\\x0D', chr(13)), '^\\\\xEF\\\\xBB\\\\xBF', '') AS text
        FROM station_files WHERE status = 200 AND body IS NOT NULL"""))
    c.append(("station_usable", """
        SELECT *, string_split_regex(text, '\\r?\\n') AS lines
        FROM station_text WHERE length(text) >= 100 AND contains(text, 'Date/Time')"""))
    pos = ",\n".join(
        f"list_position(list_transform(hdr, lambda h: contains(h, '{pat}') AND NOT contains(h, 'Flag') "
        f"AND NOT contains(h, 'Date')), TRUE) AS p_{v}" for pat, v in STATION_MEASURES.items())
    c.append(("station_headers", f"""
        SELECT *, list_position(hdr, 'Date/Time') AS p_date, {pos}
        FROM (SELECT *, string_split(regexp_replace(regexp_replace(lines[1], '^"', ''), '"$', ''), '","') AS hdr
              FROM station_usable) x"""))
    meas = ",\n".join(
        f"CASE WHEN regexp_matches(trim(f[p_{v}]), '{PLAIN}') THEN TRY_CAST(trim(f[p_{v}]) AS DOUBLE) END AS {v}"
        for v in _STATION_VARS)
    c.append(("station_lines", f"""
        SELECT file_id, CAST(i - 1 AS INTEGER) AS line_no, station_key, year, ingest_seq,
               TRY_CAST(f[p_date] AS DATE) AS date, {meas}
        FROM (SELECT *, string_split(regexp_replace(regexp_replace(lines[i], '^"', ''), '"$', ''), '","') AS f
              FROM (SELECT *, unnest(range(2, len(lines) + 1)) AS i FROM station_headers) x
              WHERE lines[i] <> '') y"""))
    any_st = " OR ".join(f"{v} IS NOT NULL" for v in _STATION_VARS)
    c.append(("station_daily", f"""
        SELECT station_key, date, {_list(_STATION_VARS)}
        FROM (SELECT l.*, row_number() OVER (PARTITION BY l.station_key, l.date
                                             ORDER BY l.year, l.file_id, l.line_no) AS rn
              FROM station_lines l
              JOIN (SELECT station_key, year, max(ingest_seq) AS ingest_seq FROM station_usable
                    GROUP BY station_key, year) n
                ON l.station_key = n.station_key AND l.year = n.year AND l.ingest_seq = n.ingest_seq
              WHERE ({any_st}) AND l.date IS NOT NULL) x
        WHERE rn = 1"""))

    # ------------------------------------------------------------ stations
    c.append(("located_sites", """
        SELECT * FROM sites WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"""))
    c.append(("station_sites", "SELECT * FROM located_sites WHERE use_stations"))
    hav = ("2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(t.lat - s.lat) / 2), 2) + "
           "cos(radians(s.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - s.lon) / 2), 2))))")
    c.append(("cand_pairs", """
        SELECT DISTINCT v.site_id, v.station_id
        FROM catalog_valid v
        JOIN (SELECT site_id, min(radius_km) AS r FROM catalog_valid WHERE valid GROUP BY site_id) m
          ON v.site_id = m.site_id AND v.radius_km = m.r
        WHERE v.valid"""))
    c.append(("ranked", f"""
        SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY dist_km, station_id) AS INTEGER) AS rank
        FROM (SELECT p.site_id, p.station_id, {hav} AS dist_km
              FROM cand_pairs p JOIN station_sites s ON p.site_id = s.site_id
              JOIN stations_dim t ON p.station_id = t.station_id) x"""))
    c.append(("selected", """
        SELECT site_id, CAST(sel_rank AS INTEGER) AS sel_rank, station_id, rank AS candidate_rank, dist_km
        FROM (SELECT r.*, s.max_stations,
                     row_number() OVER (PARTITION BY r.site_id ORDER BY r.rank) AS sel_rank
              FROM ranked r JOIN sites s ON r.site_id = s.site_id
              WHERE r.rank <= 2 * s.max_stations
                AND EXISTS (SELECT 1 FROM station_daily d
                            WHERE d.station_key = r.station_id
                              AND year(d.date) BETWEEN s.start_year AND s.end_year)) x
        WHERE sel_rank <= max_stations"""))
    c.append(("sel_days", f"""
        SELECT sel.site_id, sel.station_id, sel.sel_rank, d.date, {_list('d.' + v for v in _STATION_VARS)}
        FROM selected sel JOIN sites s ON sel.site_id = s.site_id
        JOIN station_daily d ON d.station_key = sel.station_id
         AND year(d.date) BETWEEN s.start_year AND s.end_year"""))
    fills = ",\n".join(
        f"arg_min({v}, sel_rank) FILTER (WHERE {v} IS NOT NULL) AS {v}, "
        f"min(sel_rank) FILTER (WHERE {v} IS NOT NULL) AS r_{v}, "
        f"arg_min(station_id, sel_rank) FILTER (WHERE {v} IS NOT NULL) AS s_{v}" for v in _STATION_VARS)
    c.append(("station_detail", f"""
        SELECT site_id, date, {fills}
        FROM sel_days GROUP BY site_id, date HAVING min(sel_rank) = 1"""))
    c.append(("station_series", f"SELECT site_id, date, {_list(_STATION_VARS)} FROM station_detail"))

    # --------------------------------------------------------------- merge
    c.append(("src_keys", """
        SELECT site_id, date, 1 AS priority FROM era5_daily
        UNION ALL SELECT site_id, date, 2 FROM power_daily
        UNION ALL SELECT site_id, date, 3 FROM imerg_daily
        UNION ALL SELECT site_id, date, 4 FROM station_series"""))
    c.append(("base_prio", "SELECT site_id, min(priority) AS priority FROM src_keys GROUP BY site_id"))
    c.append(("merged_dates", """
        SELECT DISTINCT k.site_id, k.date FROM src_keys k JOIN base_prio b
          ON k.site_id = b.site_id AND k.priority = b.priority"""))
    merged_cols = []
    for v in MERGED_VARIABLES:
        if v in _FALLBACK:
            merged_cols.append(f"coalesce(e.{v}, p.{_FALLBACK[v]}) AS {v}")
        elif v in _ERA5_VARS:
            merged_cols.append(f"e.{v}")
        elif v in _POWER_VARS:
            merged_cols.append(f"p.{v}")
        elif v == "precip_imerg":
            merged_cols.append("i.precip_imerg")
        else:
            merged_cols.append(f"st.{v}")
    c.append(("merged_detail", f"""
        SELECT m.site_id, m.date, {", ".join(merged_cols)},
               {", ".join(f"e.{v} AS _era5_{v}, p.{pwc} AS {pwc}" for v, pwc in _FALLBACK.items())}
        FROM merged_dates m
        LEFT JOIN era5_daily e ON m.site_id = e.site_id AND m.date = e.date
        LEFT JOIN power_daily p ON m.site_id = p.site_id AND m.date = p.date
        LEFT JOIN (SELECT * FROM imerg_daily WHERE precip_imerg IS NOT NULL) i
          ON m.site_id = i.site_id AND m.date = i.date
        LEFT JOIN station_series st ON m.site_id = st.site_id AND m.date = st.date"""))
    c.append(("merged", f"SELECT site_id, date, {_list(MERGED_VARIABLES)} FROM merged_detail"))
    c.append(("merged_long", f"""
        SELECT site_id, date, x.variable, x.value
        FROM (SELECT site_id, date, unnest([{_list(_PAIRS)}]) AS x FROM merged) u"""))

    # --------------------------------------------------------- climatology
    c.append(("eligible", f"""
        SELECT site_id, variable, count(value) AS n_non_null,
               count(value) > {config.MIN_SUMMARY_VALUES} AS for_summary,
               count(value) > {config.MIN_ANOMALY_VALUES} AS for_anomaly
        FROM merged_long GROUP BY site_id, variable"""))
    c.append(("anom_long", """
        SELECT l.*, CAST(dayofyear(l.date) AS INTEGER) AS doy
        FROM merged_long l JOIN eligible e ON l.site_id = e.site_id AND l.variable = e.variable
        WHERE e.for_anomaly"""))
    c.append(("doy_stats", """
        SELECT site_id, variable, doy, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std
        FROM anom_long GROUP BY site_id, variable, doy"""))
    lo, hi = config.SMOOTH_WINDOW // 2, (config.SMOOTH_WINDOW - 1) // 2
    c.append(("smooth", f"""
        SELECT site_id, variable, doy,
               avg(mean) OVER w AS cmean, nullif(avg(std) OVER w, 0.0) AS cstd
        FROM doy_stats
        WINDOW w AS (PARTITION BY site_id, variable ORDER BY doy ROWS BETWEEN {lo} PRECEDING AND {hi} FOLLOWING)"""))
    c.append(("anomalies", """
        SELECT a.site_id, a.variable, a.date, a.doy, a.value, s.cmean, s.cstd,
               a.value - s.cmean AS anom, (a.value - s.cmean) / s.cstd AS z
        FROM anom_long a JOIN smooth s ON a.site_id = s.site_id AND a.variable = s.variable AND a.doy = s.doy"""))
    c.append(("calendar", """
        SELECT site_id, date, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
               CAST(dayofyear(date) AS INTEGER) AS doy,
               CASE WHEN month(date) IN (11, 12, 1, 2, 3) THEN 'Snow' WHEN month(date) IN (4, 5) THEN 'Melt'
                    ELSE 'Rainfall' END AS season,
               CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year
        FROM merged"""))
    c.append(("summary_long", f"""
        SELECT l.site_id, l.date, l.variable, l.value, c.year, c.month, c.season, c.water_year
        FROM merged_long l JOIN eligible e ON l.site_id = e.site_id AND l.variable = e.variable
        JOIN calendar c ON l.site_id = c.site_id AND l.date = c.date
        WHERE e.for_summary AND l.variable IN ({", ".join(repr(v) for v in SUMMARY_VARIABLES)})"""))
    c.append(("precip_use", f"""
        SELECT site_id,
               {", ".join(f"bool_or(for_summary) FILTER (WHERE variable = '{v}') AS use_{v}" for v in PRECIP_SOURCES)}
        FROM eligible GROUP BY site_id"""))
    primary = "CASE " + " ".join(f"WHEN use_{v} THEN '{v}'" for v in PRECIP_SOURCES) + " END"
    n_use = " + ".join(f"CAST(coalesce(use_{v}, FALSE) AS INTEGER)" for v in PRECIP_SOURCES)
    c.append(("precip_sites", f"""
        SELECT *, {primary} AS primary_source FROM precip_use WHERE {n_use} >= 2"""))
    c.append(("temp_sites", """
        SELECT site_id FROM eligible WHERE variable IN ('temp_max', 'temp_min') AND for_summary
        GROUP BY site_id HAVING count(*) = 2"""))
    # ----------------------------------------------------- periods, satellite
    import datetime as _dt
    as_of = config.DEFAULT_AS_OF
    yesterday = as_of - _dt.timedelta(days=1)
    cutoff = as_of - _dt.timedelta(days=config.IMERG_FINAL_LATENCY_DAYS)

    def bound(col, month, day, blank):
        t = f"trim({col})"
        return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN {blank} "
                f"WHEN regexp_matches({t}, '^[0-9]{{4}}$') THEN TRY_CAST({t} || '-{month:02d}-{day:02d}' AS DATE) "
                f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
                f"THEN CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE) END")
    c.append(("periods", f"""
        SELECT site_id, use_imerg, CAST(greatest(start_year, {config.EARLIEST_YEAR}) AS INTEGER) AS start_year,
               CAST(least(end_year, {as_of.year}) AS INTEGER) AS end_year,
               {bound("imerg_start", 1, 1, f"make_date(greatest(greatest(start_year, {config.EARLIEST_YEAR}), 2000), 6, 1)")}
                 AS imerg_start,
               {bound("imerg_end", 12, 31, f"DATE '{yesterday.isoformat()}'")} AS imerg_end
        FROM sites"""))
    c.append(("spine", f"""
        SELECT site_id, CAST(unnest(generate_series(greatest(imerg_start, DATE '{config.IMERG_FIRST_DAY.isoformat()}'),
                                                     least(imerg_end, DATE '{yesterday.isoformat()}'),
                                                     INTERVAL 1 DAY)) AS DATE) AS date
        FROM periods
        WHERE use_imerg AND imerg_start IS NOT NULL AND imerg_end IS NOT NULL
          AND greatest(imerg_start, DATE '{config.IMERG_FIRST_DAY.isoformat()}') <= least(imerg_end, DATE '{yesterday.isoformat()}')"""))
    c.append(("routed", f"""
        SELECT site_id, date, CASE WHEN date > DATE '{cutoff.isoformat()}' THEN 'Late' ELSE 'Final' END AS product
        FROM spine"""))
    c.append(("snap", """
        SELECT site_id,
               CAST(greatest(0, least(1799, round_even((lat + 89.95) / 0.1, 0))) AS INTEGER) AS lat_idx,
               CAST(greatest(0, least(3599, round_even((lon + 179.95) / 0.1, 0))) AS INTEGER) AS lon_idx
        FROM located_sites"""))
    c.append(("imerg_grid", """
        SELECT date, product, lat_idx, lon_idx, arg_min(precip_imerg, ingest_seq) AS precip_imerg
        FROM imerg_rows WHERE precip_imerg IS NOT NULL GROUP BY ALL"""))
    c.append(("imerg_best_product", """
        SELECT site_id, date, product, arg_min(precip_imerg, ingest_seq) AS precip_imerg
        FROM imerg_rows WHERE precip_imerg IS NOT NULL GROUP BY ALL"""))

    # -------------------------------------------------------- saved series
    c.append(("saved_files", """
        SELECT site_id, source, file_name, saved_at, min(body) AS body FROM saved_series GROUP BY ALL"""))
    c.append(("saved_lines", """
        SELECT site_id, source, file_name, saved_at, string_split(lines[1], ',') AS hdr,
               CAST(i - 1 AS INTEGER) AS line_no, string_split(lines[i], ',') AS f
        FROM (SELECT *, unnest(range(2, len(lines) + 1)) AS i
              FROM (SELECT *, string_split_regex(body, '\\r?\\n') AS lines FROM saved_files) x) y
        WHERE lines[i] <> ''"""))
    c.append(("saved_cells", f"""
        SELECT site_id, source, saved_at, file_name, line_no, TRY_CAST(trim(f[1]) AS DATE) AS date,
               trim(hdr[j]) AS variable,
               CASE WHEN regexp_matches(trim(f[j]), '{NUMBER}') THEN TRY_CAST(trim(f[j]) AS DOUBLE) END AS value
        FROM (SELECT *, unnest(range(2, len(hdr) + 1)) AS j FROM saved_lines) x"""))
    c.append(("saved_long", """
        SELECT site_id, source, date, variable, value
        FROM (SELECT *, row_number() OVER (PARTITION BY site_id, source, date, variable
                                           ORDER BY saved_at DESC, file_name DESC, line_no) AS rn
              FROM saved_cells WHERE date IS NOT NULL) x
        WHERE rn = 1"""))

    # ---------------------------------------------------------- box search
    def box(radius):
        return f"""
        SELECT s.site_id, t.station_id
        FROM station_sites s, stations_dim t
        WHERE abs(t.lat - s.lat) <= {radius} / 111.0
          AND least(abs(t.lon - s.lon) % 360, 360 - abs(t.lon - s.lon) % 360)
              <= least(180.0, coalesce({radius} / nullif(111.0 * cos(radians(s.lat)), 0), 180.0))"""
    c.append(("box_r", box("s.radius_km")))
    c.append(("box_2r", box("(2 * s.radius_km)")))

    return c


_CTES = _ctes()


def _with(final: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({body}\n)" for n, body in _CTES) + "\n" + final


_GAUGE_DAYS = " UNION ALL ".join(
    f"SELECT m.site_id, '{v}' AS variable, m.date, c.season, m.{v} AS value, m.{gauge} AS gauge "
    f"FROM merged m JOIN calendar c ON m.site_id = c.site_id AND m.date = c.date WHERE m.{v} IS NOT NULL" for v, gauge in GAUGE_PAIRS.items())
_SNOW_DAYS = " UNION ALL ".join(
    f"SELECT m.site_id, '{v}' AS source, c.water_year, m.date, m.{v} * {factor} AS depth "
    f"FROM merged m JOIN calendar c ON m.site_id = c.site_id AND m.date = c.date WHERE m.{v} IS NOT NULL" for v, factor in SNOW_SOURCES.items())
_RUNS = " UNION ALL ".join(
    f"SELECT site_id, variable AS source, {n} AS duration, date, count(*) OVER w AS found, sum(value) OVER w AS total FROM merged_long "
    f"WHERE value IS NOT NULL AND variable IN ({', '.join(repr(v) for v in PRECIP_SOURCES)}) "
    f"WINDOW w AS (PARTITION BY site_id, variable ORDER BY date RANGE BETWEEN INTERVAL {n - 1} DAYS PRECEDING AND CURRENT ROW)" for n in (1, 3, 7, 30))
_STATION_TEMPERATURES = " UNION ALL ".join(
    f"SELECT station_key AS station_id, '{v}' AS variable, date, {v} AS value FROM station_daily "
    f"WHERE {v} IS NOT NULL AND station_key IN (SELECT station_id FROM stations_dim)" for v in ("temp_mean_eccc", "temp_max_eccc", "temp_min_eccc"))

_V = "variable"
_PRIMARY_VALUE = "CASE p.primary_source " + " ".join(
    f"WHEN '{v}' THEN m.{v}" for v in PRECIP_SOURCES) + " END"

_FINALS = {
    # decoders
    "decode_era5": f"SELECT response_id, pos, site_id, ingest_seq, date, {_list(_ERA5_VARS)}, has_mean FROM era5_rows",
    "decode_power": f"SELECT response_id, site_id, ingest_seq, date, {_list(_POWER_VARS)} FROM power_rows",
    "decode_imerg": "SELECT response_id, site_id, date, product, ingest_seq, precip_imerg FROM imerg_rows",
    "decode_station_catalog": """SELECT response_id, feature_pos, site_id, radius_km, station_id, name, climate_id,
        lat, lon, first_date, last_date, valid FROM catalog_valid""",
    "decode_station_csv": f"""SELECT file_id, line_no, station_key, year, ingest_seq, date, {_list(_STATION_VARS)}
        FROM station_lines""",
    "era5_daily_ingest": f"SELECT site_id, date, {_list(_ERA5_VARS)} FROM era5_daily",
    "era5_stream_ingest": f"SELECT site_id, date, {_list(_ERA5_VARS)} FROM era5_daily",
    "power_daily_ingest": f"SELECT site_id, date, {_list(_POWER_VARS)} FROM power_daily",
    "power_stream_ingest": f"SELECT site_id, date, {_list(_POWER_VARS)} FROM power_daily",
    "station_daily_ingest": f"SELECT station_key, date, {_list(_STATION_VARS)} FROM station_daily",
    "station_file_stream_ingest": f"SELECT station_key, date, {_list(_STATION_VARS)} FROM station_daily",
    "station_catalog_ingest": "SELECT * FROM stations_dim",
    "imerg_resumable_ingest": "SELECT site_id, date, precip_imerg, product, n_attempts FROM imerg_daily",
    "dedupe_by_date": "SELECT site_id, date, response_id, ingest_seq, n_candidates FROM era5_ranked WHERE rn = 1",
    "era5_mean_temp_source": """SELECT r.site_id, bool_or(r.has_mean) AS mean_delivered,
        (SELECT count(*) FROM era5_daily d WHERE d.site_id = r.site_id) AS n_rows,
        (SELECT count(temp_mean) FROM era5_daily d WHERE d.site_id = r.site_id) AS n_mean
        FROM era5_rows r GROUP BY r.site_id""",
    "valid_stations": """SELECT response_id, site_id, count(*) AS n_features,
        count(*) FILTER (WHERE valid) AS n_valid,
        count(*) FILTER (WHERE first_date IS NULL OR last_date IS NULL) AS n_no_dates,
        count(*) FILTER (WHERE first_date IS NOT NULL AND last_date IS NOT NULL
                         AND (lat IS NULL OR lon IS NULL)) AS n_no_coords,
        count(*) FILTER (WHERE first_date IS NOT NULL AND last_date IS NOT NULL AND lat IS NOT NULL
                         AND lon IS NOT NULL AND station_id IS NULL) AS n_no_id
        FROM catalog_valid GROUP BY response_id, site_id""",
    # sites, periods, grid
    "grid_snap": """SELECT site_id, lat_idx, lon_idx, -89.95 + 0.1 * lat_idx AS cell_lat,
        -179.95 + 0.1 * lon_idx AS cell_lon
        FROM (SELECT site_id,
              CAST(greatest(0, least(1799, round_even((lat + 89.95) / 0.1, 0))) AS INTEGER) AS lat_idx,
              CAST(greatest(0, least(3599, round_even((lon + 179.95) / 0.1, 0))) AS INTEGER) AS lon_idx
              FROM located_sites) x""",
    "location_labels": """SELECT site_id,
        printf('%.4f', abs(lat)) || CASE WHEN lat >= 0 THEN 'N' ELSE 'S' END || '_' ||
        printf('%.4f', abs(lon)) || CASE WHEN lon < 0 THEN 'W' ELSE 'E' END AS tag,
        printf('%.4f', abs(lat)) || '°' || CASE WHEN lat >= 0 THEN 'N' ELSE 'S' END || ', ' ||
        printf('%.4f', abs(lon)) || '°' || CASE WHEN lon < 0 THEN 'W' ELSE 'E' END AS display
        FROM located_sites""",
    "haversine_distance": f"""SELECT DISTINCT v.site_id, v.station_id,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(t.lat - s.lat) / 2), 2) +
            cos(radians(s.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - s.lon) / 2), 2)))) AS dist_km
        FROM catalog_valid v JOIN located_sites s ON v.site_id = s.site_id
        JOIN stations_dim t ON v.station_id = t.station_id WHERE v.valid""",
    "station_bbox_candidates": """SELECT s.site_id, t.station_id,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(t.lat - s.lat) / 2), 2) +
            cos(radians(s.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - s.lon) / 2), 2)))) AS dist_km
        FROM station_sites s, stations_dim t
        WHERE abs(t.lat - s.lat) <= s.radius_km / 111.0
          AND least(abs(t.lon - s.lon) % 360, 360 - abs(t.lon - s.lon) % 360)
              <= least(180.0, s.radius_km / (111.0 * cos(radians(s.lat))))""",
    "nearest_stations": """SELECT r.site_id, r.rank, r.station_id, t.name, r.dist_km, t.first_date, t.last_date
        FROM ranked r JOIN stations_dim t ON r.station_id = t.station_id WHERE r.rank <= 8""",
    "select_stations": "SELECT * FROM selected",
    "station_roles": """SELECT s.site_id, s.sel_rank, CASE WHEN s.sel_rank = 1 THEN 'Primary' ELSE 'Gap-fill' END AS role,
        s.station_id, t.name, s.dist_km, t.first_date, t.last_date
        FROM selected s LEFT JOIN stations_dim t ON s.station_id = t.station_id""",
    "site_station_series": "SELECT * FROM station_series",
    "satellite_series_update": """SELECT r.site_id, r.date, coalesce(s.value, d.precip_imerg) AS precip_imerg,
        CASE WHEN s.value IS NOT NULL THEN 'saved' WHEN d.precip_imerg IS NOT NULL THEN 'landed' ELSE 'missing' END AS origin,
        CASE WHEN s.value IS NULL THEN CASE WHEN d.precip_imerg IS NOT NULL THEN d.product ELSE r.product END END AS product
        FROM routed r LEFT JOIN imerg_daily d ON r.site_id = d.site_id AND r.date = d.date
        LEFT JOIN saved_long s ON r.site_id = s.site_id AND r.date = s.date AND s.source = 'IMERG' AND s.variable = 'precip_imerg'""",
    "station_gap_fill": " UNION ALL ".join(
        f"SELECT site_id, date, '{v}' AS variable, {v} AS value, r_{v} AS donor_rank, s_{v} AS donor_station_id "
        f"FROM station_detail WHERE {v} IS NOT NULL" for v in _STATION_VARS),
    # merge
    "merge_sources": "SELECT * FROM merged",
    "base_source_select": f"""SELECT b.site_id, {_case('b.priority', {1: 'ERA5Land', 2: 'POWER', 3: 'IMERG', 4: 'ECCC'})}
        AS base_source,
        (SELECT count(DISTINCT date) FROM src_keys k WHERE k.site_id = b.site_id AND k.priority = b.priority) AS n_days,
        (SELECT count(DISTINCT date) FROM src_keys k WHERE k.site_id = b.site_id AND k.priority <> b.priority
            AND NOT EXISTS (SELECT 1 FROM src_keys k2 WHERE k2.site_id = b.site_id AND k2.priority = b.priority
                            AND k2.date = k.date)) AS lost_days
        FROM base_prio b""",
    "cross_source_fill": " UNION ALL ".join(
        f"SELECT site_id, date, '{v}' AS variable, {pwc} AS value FROM merged_detail "
        f"WHERE _era5_{v} IS NULL AND {pwc} IS NOT NULL" for v, pwc in _FALLBACK.items()),
    "hydro_calendar": "SELECT * FROM calendar",
    "chronological_series": """SELECT site_id, date,
        CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS seq FROM merged""",
    # climatology
    "eligible_variables": "SELECT * FROM eligible",
    "doy_stats": "SELECT * FROM doy_stats",
    "smooth_climatology": "SELECT * FROM smooth",
    "climatology_update": "SELECT * FROM smooth",
    "gauge_corrected_series": f"""SELECT site_id, variable, date, season, value,
        CASE WHEN n_reference > 60 THEN CASE WHEN variable LIKE 'precip%' THEN greatest(0.0, moved) ELSE moved END END AS corrected, n_reference
        FROM (SELECT *, gauges[1 + len(list_filter(known, lambda k: k < inside))] + value - inside AS moved
              FROM (SELECT d.*, r.gauges, r.known, coalesce(r.n, 0) AS n_reference, greatest(r.known[1], least(r.known[-1], d.value)) AS inside
                    FROM ({_GAUGE_DAYS}) d LEFT JOIN (
                        SELECT site_id, variable, season, count(*) AS n, list(value ORDER BY value) AS known, list(gauge ORDER BY gauge) AS gauges
                        FROM ({_GAUGE_DAYS}) WHERE gauge IS NOT NULL GROUP BY ALL) r
                    ON d.site_id = r.site_id AND d.variable = r.variable AND d.season = r.season))""",
    "snow_seasons": f"""SELECT * FROM (WITH days AS ({_SNOW_DAYS}),
        covers AS (SELECT a.site_id, a.source, a.water_year, a.date AS cover_start, max(b.date) AS cover_end, max(b.depth) AS peak_cm,
                          arg_max(b.date, [b.depth, -datediff('day', DATE '2000-01-01', b.date)]) AS peak_date
                   FROM days a JOIN days b ON a.site_id = b.site_id AND a.source = b.source AND a.water_year = b.water_year AND b.date >= a.date
                   WHERE a.depth >= 1 AND b.depth >= 1 AND NOT EXISTS (
                       SELECT 1 FROM days g WHERE g.site_id = a.site_id AND g.source = a.source AND g.water_year = a.water_year
                       AND g.depth < 1 AND g.date > a.date AND g.date < b.date) GROUP BY ALL),
        best AS (SELECT * FROM covers QUALIFY row_number() OVER (
                     PARTITION BY site_id, source, water_year ORDER BY cover_end - cover_start DESC, cover_start) = 1)
        SELECT d.*, b.cover_start, b.cover_end, b.peak_cm, b.peak_date
        FROM (SELECT site_id, source, water_year, count(*) AS n_days, count(*) FILTER (WHERE depth >= 1) AS snow_days FROM days GROUP BY ALL) d
        LEFT JOIN best b ON d.site_id = b.site_id AND d.source = b.source AND d.water_year = b.water_year)""",
    "precip_return_levels": f"""SELECT * FROM (WITH runs AS (SELECT *, year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS water_year
                     FROM ({_RUNS}) WHERE found = duration),
        years AS (SELECT site_id, source, water_year FROM runs WHERE duration = 1 GROUP BY ALL
                  HAVING count(*) >= 0.9 * (make_date(water_year, 10, 1) - make_date(water_year - 1, 10, 1))),
        maxima AS (SELECT site_id, source, duration, water_year, max(total) AS x FROM runs SEMI JOIN years USING (site_id, source, water_year) GROUP BY ALL),
        spread AS (SELECT a.site_id, a.source, a.duration, avg(abs(a.x - b.x)) / 2 / ln(2) AS b FROM maxima a JOIN maxima b
                   ON a.site_id = b.site_id AND a.source = b.source AND a.duration = b.duration AND a.water_year < b.water_year GROUP BY ALL),
        means AS (SELECT site_id, source, duration, count(*) AS n, avg(x) AS mean FROM maxima GROUP BY ALL)
        SELECT m.site_id, m.source, m.duration, t AS return_period, m.n AS n_years, mean - 0.5772157 * b - b * ln(-ln(1 - 1 / t)) AS level
        FROM means m JOIN spread s ON m.site_id = s.site_id AND m.source = s.source AND m.duration = s.duration,
             (SELECT unnest([2, 5, 10, 25, 50, 100]) AS t) WHERE m.n >= 10)""",
    "station_neighbour_check": f"""SELECT * FROM (WITH t AS ({_STATION_TEMPERATURES}),
        near AS (SELECT a.station_id, b.station_id AS other FROM stations_dim a, stations_dim b WHERE a.station_id <> b.station_id
                 AND 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) +
                     cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 150),
        found AS (SELECT t.*, count(*) AS n_neighbours, median(o.value) AS neighbour_median FROM t JOIN near n ON t.station_id = n.station_id
                  JOIN t o ON o.station_id = n.other AND o.variable = t.variable AND o.date = t.date GROUP BY ALL),
        apart AS (SELECT *, value - neighbour_median AS difference FROM found),
        scored AS (SELECT *, CASE WHEN min(difference) OVER w < max(difference) OVER w
                                  THEN round((difference - avg(difference) OVER w) / stddev_samp(difference) OVER w, 4) END AS score
                   FROM apart WINDOW w AS (PARTITION BY station_id, variable))
        SELECT station_id, variable, date, value, n_neighbours, neighbour_median, difference, score, coalesce(abs(score) >= 4, FALSE) AS suspect FROM scored)""",
    "daily_anomalies": "SELECT site_id, variable, date, value, cmean, cstd, anom, z FROM anomalies",
    "attach_climatology": "SELECT site_id, variable, date, doy, cmean, cstd FROM anomalies",
    "extreme_days": f"""SELECT site_id, variable, date, value, cmean, z FROM anomalies
        WHERE abs(z) >= {config.Z_THRESHOLD}""",
    "anomaly_class": f"""SELECT site_id, variable, date, z,
        CASE WHEN coalesce(z, 0) >= {config.Z_THRESHOLD} THEN 'high'
             WHEN coalesce(z, 0) <= -{config.Z_THRESHOLD} THEN 'low' ELSE 'normal' END AS class
        FROM anomalies""",
    "anomaly_class_counts": f"""SELECT a.site_id, a.variable, c.water_year, c.season,
        CASE WHEN coalesce(z, 0) >= {config.Z_THRESHOLD} THEN 'high'
             WHEN coalesce(z, 0) <= -{config.Z_THRESHOLD} THEN 'low' ELSE 'normal' END AS class,
        count(*) AS n_days
        FROM anomalies a JOIN calendar c ON a.site_id = c.site_id AND a.date = c.date
        GROUP BY ALL""",
    "extremes_export": f"""SELECT a.site_id, a.variable, a.date, c.season, c.water_year, a.value, a.cmean, a.z,
        {_case('a.variable', SOURCE_LABEL)} AS source,
        CAST(row_number() OVER (PARTITION BY a.site_id, a.variable ORDER BY round(a.z, 9) DESC, a.date) AS INTEGER)
          AS rank_in_variable
        FROM anomalies a JOIN calendar c ON a.site_id = c.site_id AND a.date = c.date
        WHERE abs(a.z) >= {config.Z_THRESHOLD}""",
    # summaries
    "seasonal_summary": """SELECT site_id, variable, water_year, season, avg(value) AS mean_value,
        max(value) AS max_value, sum(value) AS total_value, count(value) AS n_days
        FROM summary_long WHERE value IS NOT NULL GROUP BY ALL""",
    "monthly_mean": """SELECT site_id, variable, year, month, avg(value) AS mean_value, count(value) AS n_days
        FROM summary_long WHERE value IS NOT NULL GROUP BY ALL""",
    "year_month_matrix": "SELECT site_id, variable, year, " + ", ".join(
        f"avg(value) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13)) +
        " FROM summary_long WHERE value IS NOT NULL GROUP BY site_id, variable, year",
    "freeze_thaw_days": """SELECT c.site_id, c.water_year, c.season,
        count(*) FILTER (WHERE m.temp_min < 0 AND m.temp_max > 0) AS ft_days, count(*) AS n_days
        FROM calendar c JOIN merged m ON c.site_id = m.site_id AND c.date = m.date
        WHERE c.site_id IN (SELECT site_id FROM temp_sites) GROUP BY ALL""",
    "temperature_envelope": """SELECT site_id, date, temp_max, temp_min,
        coalesce(temp_min < 0 AND temp_max > 0, FALSE) AS freeze_thaw
        FROM merged WHERE site_id IN (SELECT site_id FROM temp_sites)""",
    "water_year_precip_totals": " UNION ALL ".join(
        f"""SELECT c.site_id, '{v}' AS source, c.water_year, sum(coalesce(m.{v}, 0.0)) AS total,
            count(m.{v}) AS n_days
            FROM calendar c JOIN merged m ON c.site_id = m.site_id AND c.date = m.date
            JOIN precip_sites p ON c.site_id = p.site_id WHERE p.use_{v} GROUP BY ALL"""
        for v in PRECIP_SOURCES),
    "precip_source_diff": " UNION ALL ".join(
        f"""SELECT m.site_id, m.date, p.primary_source, '{v}' AS other_source,
            coalesce({_PRIMARY_VALUE}, 0.0) - coalesce(m.{v}, 0.0) AS diff,
            ({_PRIMARY_VALUE}) IS NOT NULL AND m.{v} IS NOT NULL AS both_present
            FROM merged m JOIN precip_sites p ON m.site_id = p.site_id
            WHERE p.use_{v} AND p.primary_source <> '{v}'"""
        for v in PRECIP_SOURCES),
    "source_coverage": f"""SELECT site_id, variable, CAST({_case(_V, POSITION)} AS INTEGER) AS position,
        n_non_null AS n_days, {_case(_V, SOURCE)} AS source, {_case(_V, SOURCE_LABEL)} AS source_label,
        {_case(_V, UNIT)} AS unit, {_case(_V, RECOMMENDED)} AS recommended
        FROM eligible WHERE for_summary""",
    "site_summary": f"""SELECT m.site_id, count(*) AS n_days, min(m.date) AS first_date, max(m.date) AS last_date,
        (SELECT CAST(count(*) AS INTEGER) FROM eligible e WHERE e.site_id = m.site_id AND e.n_non_null > 0)
          AS n_variables,
        (SELECT {_case('b.priority', {1: 'ERA5Land', 2: 'POWER', 3: 'IMERG', 4: 'ECCC'})} FROM base_prio b
          WHERE b.site_id = m.site_id) AS base_source,
        count(m.precip_imerg) > {config.MIN_SUMMARY_VALUES} AS has_imerg,
        count(m.precip_eccc) > {config.MIN_SUMMARY_VALUES} OR count(m.temp_mean_eccc) > {config.MIN_SUMMARY_VALUES}
          AS has_eccc
        FROM merged m GROUP BY m.site_id""",
    "series_panel": f"""SELECT l.site_id, l.variable, l.date, l.value, a.cmean,
        {_case('l.variable', UNIT)} AS unit, {_case('l.variable', RECOMMENDED)} AS recommended
        FROM merged_long l JOIN eligible e ON l.site_id = e.site_id AND l.variable = e.variable
        LEFT JOIN anomalies a ON l.site_id = a.site_id AND l.variable = a.variable AND l.date = a.date
        WHERE e.for_summary AND l.variable IN ({", ".join(repr(v) for v in GROUPS["COMBINED"])})""",
    "soil_layer_panel": f"""SELECT l.site_id, l.date, l.variable AS layer, l.value
        FROM merged_long l JOIN eligible e ON l.site_id = e.site_id AND l.variable = e.variable
        WHERE e.for_summary AND l.variable IN ({", ".join(repr(v) for v in SOIL_LAYERS)})""",
}


def _granule_case() -> str:
    from hydroclim.operators.satellite import GRANULE_NAMES
    whens = []
    for product, pattern in GRANULE_NAMES.items():
        prefix, suffix = pattern.split("{D}")
        whens.append(f"WHEN '{product}' THEN '{prefix}' || strftime(r.date, '%Y%m%d') || '{suffix}'")
    return "CASE r.product " + " ".join(whens) + " END"


_GRANULE_CASE = _granule_case()


def _profile_sql() -> str:
    parts = []
    datasets = [("ERA5Land", "era5_daily", _ERA5_VARS), ("POWER", "power_daily", _POWER_VARS),
                ("IMERG", "imerg_daily", ["precip_imerg"]), ("ECCC", "station_series", _STATION_VARS)]
    for name, table, cols in datasets:
        for v in cols:
            parts.append(f"""SELECT '{name}' AS dataset, site_id, '{v}' AS variable, count(*) AS n_rows,
                min(date) AS first_date, max(date) AS last_date, count({v}) AS n_non_null,
                count(*) - count({v}) AS n_null, avg({v}) AS mean, min({v}) AS min_value, max({v}) AS max_value
                FROM {table} GROUP BY site_id""")
    return " UNION ALL ".join(parts)


def _quarantine_sql() -> str:
    def reason(src, data_test):
        return f"""CASE WHEN status IS NULL OR body IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_status'
            WHEN contains(lower(left(body, 200)), '<html') THEN 'html'
            WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'not_json'
            WHEN {data_test} THEN 'no_data' END"""
    era5 = reason("era5", "json_type(json_extract(body, '$.daily')) IS DISTINCT FROM 'OBJECT'")
    power = reason("power", "json_type(json_extract(body, '$.properties.parameter')) IS DISTINCT FROM 'OBJECT'")
    cat = reason("catalog", "json_type(json_extract(body, '$.features')) IS DISTINCT FROM 'ARRAY'")
    return f"""SELECT * FROM (
        SELECT 'era5' AS source, response_id AS id, site_id, status, {era5} AS reason FROM era5_responses
        UNION ALL SELECT 'power', response_id, site_id, status, {power} FROM power_responses
        UNION ALL SELECT 'catalog', response_id, site_id, status, {cat} FROM catalog_responses
        UNION ALL SELECT 'imerg', r.response_id, r.site_id, r.status,
            CASE WHEN r.status IS NULL OR r.body IS NULL THEN 'no_response' WHEN r.status <> 200 THEN 'http_status'
                 WHEN contains(lower(left(r.body, 200)), '<html') THEN 'html'
                 WHEN d.precip_imerg IS NULL THEN 'no_data' END
            FROM imerg_responses r JOIN imerg_rows d ON r.response_id = d.response_id
        UNION ALL SELECT 'station_file', f.file_id, CAST(NULL AS BIGINT), f.status,
            CASE WHEN f.status IS NULL OR f.body IS NULL THEN 'no_response' WHEN f.status <> 200 THEN 'http_status'
                 WHEN contains(lower(left(t.text, 200)), '<html') THEN 'html'
                 WHEN NOT (length(t.text) >= 100 AND contains(t.text, 'Date/Time')) THEN 'no_data' END
            FROM station_files f LEFT JOIN station_text t ON f.file_id = t.file_id) q
        WHERE reason IS NOT NULL"""


def _backfill_sql() -> str:
    import datetime as _dt
    as_of = config.DEFAULT_AS_OF
    era5_end = as_of - _dt.timedelta(days=config.ERA5_LAG_DAYS)
    e, p = config.ERA5_WINDOW_YEARS, config.POWER_WINDOW_YEARS
    return f"""
        SELECT site_id, 'ERA5Land' AS source, make_date(cs, 1, 1) AS window_start,
               CASE WHEN least(cs + {e - 1}, end_year) >= {era5_end.year} THEN DATE '{era5_end.isoformat()}'
                    ELSE make_date(least(cs + {e - 1}, end_year), 12, 31) END AS window_end
        FROM (SELECT site_id, end_year, unnest(range(start_year, end_year + 1, {e})) AS cs
              FROM sites WHERE start_year <= end_year) x
        WHERE cs <= {era5_end.year}
        UNION ALL
        SELECT site_id, 'POWER', make_date(cs, 1, 1),
               least(make_date(least(cs + {p - 1}, end_year), 12, 31), DATE '{as_of.isoformat()}')
        FROM (SELECT site_id, end_year,
                     unnest(range(greatest(start_year, {config.POWER_FIRST_YEAR}), end_year + 1, {p})) AS cs
              FROM sites WHERE start_year <= end_year) y"""


def _column_resolution_sql() -> str:
    # Headers are reported as written, so the body is decoded as UTF-8 here
    # rather than kept with escaped bytes.
    names = {"precip_eccc": "col_precip", "temp_mean_eccc": "col_temp_mean", "temp_max_eccc": "col_temp_max",
             "temp_min_eccc": "col_temp_min", "snow_ground_eccc": "col_snow_ground"}
    pos = ", ".join(
        f"hdr[list_position(list_transform(hdr, lambda h: contains(h, '{pat}') AND NOT contains(h, 'Flag') "
        f"AND NOT contains(h, 'Date')), TRUE)] AS {names[v]}" for pat, v in STATION_MEASURES.items())
    return f"""
        SELECT u.file_id, u.station_key, u.year, {pos}
        FROM station_usable u JOIN (
          SELECT file_id, string_split(regexp_replace(regexp_replace(
                   string_split_regex(regexp_replace(decode(body), '^\uFEFF', ''), '\r?\n')[1],
                   '^"', ''), '"$', ''), '","') AS hdr
          FROM station_files WHERE status = 200 AND body IS NOT NULL) h ON u.file_id = h.file_id"""


def _csv_report_sql() -> str:
    def any_value(cols):
        return " OR ".join(f"{c} IS NOT NULL" for c in cols)
    # The merged file also carries calendar columns derived from the date, so
    # every one of its rows has data.
    datasets = [("ERA5Land", "era5_daily", any_value(_ERA5_VARS)), ("POWER", "power_daily", any_value(_POWER_VARS)),
                ("IMERG", "imerg_daily", "precip_imerg IS NOT NULL"),
                ("ECCC", "station_series", any_value(_STATION_VARS)), ("MERGED", "merged", "TRUE")]
    parts = [f"""SELECT d.site_id, '{name}' AS dataset, '{name}_daily_' || t.tag || '.csv' AS file_name,
                 count(*) AS n_rows, count(*) FILTER (WHERE {cond}) AS n_rows_with_data
                 FROM {table} d JOIN ({_FINALS["location_labels"]}) t ON d.site_id = t.site_id GROUP BY ALL"""
             for name, table, cond in datasets]
    return " UNION ALL ".join(parts)


_FINALS.update({
    "daily_csv_export": _csv_report_sql(),
    "backfill_windows": _backfill_sql(),
    "station_column_resolution": _column_resolution_sql(),
    "normalize_period": """SELECT site_id, start_year, end_year, imerg_start, imerg_end,
        coalesce(imerg_start IS NOT NULL AND imerg_end IS NOT NULL AND start_year <= end_year, FALSE) AS valid
        FROM periods""",
    "imerg_date_spine": "SELECT site_id, date FROM spine",
    "imerg_product_routing": "SELECT * FROM routed",
    "imerg_product_day_counts": """SELECT site_id, count(*) FILTER (WHERE product = 'Final') AS final_days,
        count(*) FILTER (WHERE product = 'Late') AS late_days, count(*) AS total_days FROM routed GROUP BY site_id""",
    "granule_manifest": f"""SELECT r.site_id, r.date, r.product,
        strftime(r.date, '%Y/%m/') || {_GRANULE_CASE} AS path,
        '[0][' || s.lon_idx || '][' || s.lat_idx || ']' AS selector
        FROM routed r JOIN snap s ON r.site_id = s.site_id""",
    "imerg_grid_lookup": """SELECT r.site_id, r.date, r.product, s.lat_idx, s.lon_idx, g.precip_imerg
        FROM routed r JOIN snap s ON r.site_id = s.site_id
        LEFT JOIN imerg_grid g ON g.date = r.date AND g.product = r.product AND g.lat_idx = s.lat_idx
                               AND g.lon_idx = s.lon_idx""",
    "imerg_missing_days": """SELECT site_id, date FROM spine s WHERE NOT EXISTS (
        SELECT 1 FROM imerg_daily d WHERE d.site_id = s.site_id AND d.date = s.date AND d.precip_imerg IS NOT NULL)""",
    "imerg_patch_missing": """SELECT v.site_id, v.date, coalesce(v.value, d.precip_imerg) AS precip_imerg,
        v.value IS NULL AND d.precip_imerg IS NOT NULL AS patched
        FROM saved_long v LEFT JOIN (SELECT * FROM imerg_daily WHERE precip_imerg IS NOT NULL) d
          ON v.site_id = d.site_id AND v.date = d.date
        WHERE v.source = 'IMERG' AND v.variable = 'precip_imerg'""",
    "retry_candidates": """SELECT d.site_id, d.date FROM imerg_daily d
        JOIN (SELECT site_id FROM imerg_daily GROUP BY site_id
              HAVING count(*) FILTER (WHERE precip_imerg IS NULL) > 0
                 AND count(*) FILTER (WHERE precip_imerg IS NULL) < 0.5 * count(*)) s ON d.site_id = s.site_id
        WHERE d.precip_imerg IS NULL""",
    "imerg_late_final_revisions": """SELECT f.site_id, f.date, f.precip_imerg AS final_value, l.precip_imerg AS late_value,
        f.precip_imerg - l.precip_imerg AS diff
        FROM imerg_best_product f JOIN imerg_best_product l
          ON f.site_id = l.site_id AND f.date = l.date AND f.product = 'Final' AND l.product = 'Late'""",
    "saved_series_reload": "SELECT * FROM saved_long",
    "snapshot_health": """SELECT f.site_id, f.source, f.file_name, f.saved_at, coalesce(n_rows, 0) AS n_rows,
        coalesce(n_with_data, 0) AS n_with_data, coalesce(head_has_data, FALSE) AS head_has_data,
        coalesce(n_rows, 0) > 0 AND coalesce(head_has_data, FALSE) AS usable
        FROM saved_files f LEFT JOIN (
          SELECT site_id, source, file_name, saved_at, count(*) AS n_rows,
                 count(*) FILTER (WHERE len(list_filter(f[2:], lambda x: trim(x) <> '')) > 0) AS n_with_data,
                 bool_or(len(list_filter(f[2:], lambda x: trim(x) <> '')) > 0) FILTER (WHERE line_no <= 20)
                   AS head_has_data
          FROM saved_lines GROUP BY ALL) l
        USING (site_id, source, file_name, saved_at)""",
    "station_radius_fallback": """SELECT s.site_id,
        CASE WHEN a.n > 0 THEN s.radius_km WHEN b.n > 0 THEN 2 * s.radius_km END AS radius_used,
        coalesce(a.n, b.n, 0) AS n_candidates
        FROM station_sites s
        LEFT JOIN (SELECT site_id, count(*) AS n FROM box_r GROUP BY site_id) a ON s.site_id = a.site_id
        LEFT JOIN (SELECT site_id, count(*) AS n FROM box_2r GROUP BY site_id) b
          ON s.site_id = b.site_id AND a.site_id IS NULL""",
    "station_manifest_export": _FINALS["station_roles"],
    "fill_audit": "SELECT site_id, variable, donor, count(*) AS n_filled FROM (" + " UNION ALL ".join(
        f"SELECT site_id, '{v}' AS variable, s_{v} AS donor FROM station_detail WHERE {v} IS NOT NULL AND r_{v} > 1"
        for v in _STATION_VARS) + " UNION ALL " + " UNION ALL ".join(
        f"SELECT site_id, '{v}', 'POWER' FROM merged_detail WHERE _era5_{v} IS NULL AND {pwc} IS NOT NULL"
        for v, pwc in _FALLBACK.items()) + ") x GROUP BY ALL",
    "column_profile": _profile_sql(),
    "payload_quarantine": _quarantine_sql(),
})


#: Query name -> DuckDB SQL computing the same rows.
ORACLE_SQL: dict[str, str] = {name: _with(final) for name, final in _FINALS.items()}
