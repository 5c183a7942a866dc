"""DuckDB SQL reference implementations of the transit queries, used to verify the Spark jobs.

Each query constant is a complete statement over the input tables. Spatial queries use brute force:
every stop is compared with every edge, without a grid or tree index.
"""

from tallygrid.sources.csv_sql import line_ctes, build_cast_sql
from tallygrid.sources.specs import TableSpec
from tallygrid.transit.stops import VEHICLES
from tallygrid.transit.tables import FEED_SPECS, LINE_SOURCES, LOAD_SPECS, STOP_TIMES
from tallygrid.warehouse.sources import ADDRESS

# GRS80 ellipsoid parameters, duplicated on purpose so tests catch errors in the jobs' constants.
EQUATORIAL_RADIUS = 6378137
FLATTENING = 1 / 298.257222101

_ECCENTRICITY_SQUARED = f"{FLATTENING * (2 - FLATTENING)}::double"


def _union_all(selects) -> str:
    return "\nUNION ALL\n".join(selects)


def _round(value: str, places: int) -> str:
    return f"round(({value})::decimal(28,9), {places})::double"


def _curvature_term_sql(lat: str) -> str:
    return f"(1 - {_ECCENTRICITY_SQUARED} * sin(radians({lat})) ** 2)"


def _geodesic_distance_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    b1, b2 = (f"atan({1 - FLATTENING}::double * tan(radians({y})))" for y in (y1, y2))
    p = f"sin(({b1} + {b2}) / 2) ** 2"
    q = f"sin(({b2} - {b1}) / 2) ** 2"
    h = f"({q} + cos({b1}) * cos({b2}) * sin(radians({x2} - {x1}) / 2) ** 2)"
    arc = f"(2 * asin(sqrt({h})))"
    return f"""if({h} = 0, 0, {EQUATORIAL_RADIUS} * sqrt({arc} * ({arc} - {_ECCENTRICITY_SQUARED} / 2 * (
        ({arc} - sin({arc})) * {p} * (1 - {q}) / (1 - {h})
        + ({arc} + sin({arc})) * (1 - {p}) * {q} / {h}))))"""


def _format_number_sql(value: str) -> str:
    return rf"regexp_replace({value}::decimal(12,9)::text, '\.?0+$', '')"


# Load and data quality queries

_CSV_SOURCES = (ADDRESS, *LINE_SOURCES)
_STOP_TIME_NUMERIC_TYPES = {
    c: dtype for c, dtype in STOP_TIMES.columns.items() if dtype != "string"
}
_NUMERIC_CASTS = ", ".join(
    f"{build_cast_sql(c, t)} AS {c}" for c, t in _STOP_TIME_NUMERIC_TYPES.items()
)
_VALID_NUMBERS_CONDITION = " AND ".join(
    f"(raw.{c} IS NULL OR {build_cast_sql(f'raw.{c}', t)} IS NOT NULL)"
    for c, t in _STOP_TIME_NUMERIC_TYPES.items()
)
_VALID_STOP_TIME_CONDITION = " AND ".join(
    [
        _VALID_NUMBERS_CONDITION,
        *(f"raw.{column} IS NOT NULL" for column in STOP_TIMES.required),
    ]
)

WITH_FEED = f"""
WITH {",".join(map(line_ctes, _CSV_SOURCES))},
mended_stop_times AS (
    SELECT * REPLACE (
        nullif(stop_sequence, '') AS stop_sequence, nullif(stop_headsign, '') AS stop_headsign,
        nullif(pickup_type, '') AS pickup_type, nullif(drop_off_type, '') AS drop_off_type,
        nullif(regexp_extract(shape_dist_traveled, '(?s)^"?(.*?)"?$', 1), '')
            AS shape_dist_traveled)
    FROM stop_times_raw
),
stop_times AS (
    SELECT * REPLACE ({_NUMERIC_CASTS}) FROM mended_stop_times raw WHERE {_VALID_STOP_TIME_CONDITION}
)
"""

REJECTED_LINES = WITH_FEED + _union_all(
    f"""SELECT file_path, line_no, source_name, reason
        FROM {spec.name}_lines WHERE reason IS NOT NULL""" for spec in _CSV_SOURCES
)

TYPED_SHAPES = f"{WITH_FEED} FROM shapes"
TYPED_STOP_TIMES = f"{WITH_FEED} FROM stop_times"

AREA_ALLOCATIONS = f"""{WITH_FEED}
SELECT 'council' AS area_kind, mb_code_2021, lga_code_2021 AS area_code, lga_name_2021 AS area_name,
       state_code_2021, state_name_2021, area_albers_sqkm FROM lga
UNION ALL
SELECT 'suburb', mb_code_2021, sal_code_2021, sal_name_2021,
       state_code_2021, state_name_2021, area_albers_sqkm FROM block_suburbs"""

KEY_VIOLATIONS = WITH_FEED + _union_all(
    f"""SELECT '{name}' AS table_name, {spec.key[0]} AS key_1,
               {(*spec.key, "NULL")[1]}::text AS key_2,
               count(*) AS row_count, count(DISTINCT t) AS distinct_rows
        FROM {name} t GROUP BY {", ".join(spec.key)} HAVING row_count > 1 OR key_1 IS NULL"""
    for name, spec in FEED_SPECS.items()
    if spec.key
)

ORPHAN_KEYS = WITH_FEED + _union_all(
    f"""SELECT '{name}' AS child_table, '{key}' AS child_column, {key} AS missing_key,
               count(*) AS child_rows
        FROM {"stop_times_raw" if spec is STOP_TIMES else name} ANTI JOIN {parent} USING ({key})
        WHERE {key} IS NOT NULL GROUP BY {key}"""
    for name, spec in FEED_SPECS.items()
    for key, parent in spec.links.items()
)

_RAW_ROWS = {
    "routes": "routes",
    "stops": "stops",
    "trips": "trips",
    "stop_times": """(SELECT * REPLACE (nullif(stop_sequence, '') AS stop_sequence)
                      FROM stop_times_raw)""",
}

REQUIRED_NULLS = _union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name,
               count(*) - count({column}) AS null_rows, count(*) AS total_rows FROM {relation}"""
    for name, relation in _RAW_ROWS.items()
    for column in FEED_SPECS[name].required
)


def _build_load_ctes(spec: TableSpec) -> str:
    name = spec.name
    not_null_checks = [f"{column} IS NOT NULL" for column in spec.required]
    foreign_key_checks = [
        f"({column} IS NULL OR {column} IN (SELECT p.{column} FROM {parent}_loaded p))"
        for column, parent in spec.links.items()
    ]
    dedup_sql = f"""FROM (SELECT DISTINCT * FROM {name}_valid)
                 QUALIFY count(*) OVER (PARTITION BY {", ".join(spec.key)}) = 1"""
    return f""",
{name}_valid AS (FROM {name} WHERE {" AND ".join(not_null_checks) or "true"}),
{name}_keyed AS ({dedup_sql if spec.key else f"FROM {name}_valid"}),
{name}_loaded AS (FROM {name}_keyed WHERE {" AND ".join(foreign_key_checks) or "true"})"""


def _load_counts_sql(spec: TableSpec) -> str:
    data_lines = f"csv_lines WHERE source_name = '{spec.name}' AND line_no > 1"
    source = data_lines if spec in LINE_SOURCES else _RAW_ROWS.get(spec.name, spec.name)
    stages = (
        source,
        *(f"{spec.name}_{suffix}" for suffix in ("valid", "keyed", "loaded")),
    )
    return f"SELECT '{spec.name}', {', '.join(f'(SELECT count(*) FROM {stage})' for stage in stages)}"


WITH_LOAD = WITH_FEED + "".join(map(_build_load_ctes, LOAD_SPECS.values()))

LOAD_COUNTS = f"""{WITH_LOAD}
SELECT table_name, rows_in, rows_in - n_valid AS rejected_invalid,
       n_valid - n_keyed AS rejected_key, n_keyed - rows_loaded AS rejected_link, rows_loaded
FROM ({_union_all(map(_load_counts_sql, LOAD_SPECS.values()))})
     counts(table_name, rows_in, n_valid, n_keyed, rows_loaded)"""


def _rejected_rows_sql(spec: TableSpec) -> str:
    """Build a query that returns one ``reason`` for each row rejected when loading a table."""
    name = spec.name
    if spec in LINE_SOURCES:
        selects = [f"SELECT reason FROM {name}_lines WHERE reason IS NOT NULL"]
    elif spec is STOP_TIMES:
        selects = [
            f"""SELECT if({_VALID_NUMBERS_CONDITION}, 'missing_required', 'bad_value') AS reason
                FROM mended_stop_times raw WHERE NOT ({_VALID_STOP_TIME_CONDITION})"""
        ]
    else:
        invalid = f"(FROM {name} EXCEPT ALL FROM {name}_valid)"
        selects = [f"SELECT 'missing_required' AS reason FROM {invalid}"]
    if spec.key:
        duplicates = (
            f"(FROM {name}_valid EXCEPT ALL SELECT DISTINCT * FROM {name}_valid)"
        )
        conflicts = f"(FROM {name}_valid EXCEPT FROM {name}_keyed)"
        selects.append(f"SELECT 'repeated_row' FROM {duplicates}")
        selects.append(f"SELECT 'conflicting_key' FROM {conflicts}")
    if spec.links:
        cases = " ".join(
            f"""WHEN t.{c} IS NOT NULL AND t.{c} NOT IN (SELECT p.{c} FROM {parent}_loaded p)
                THEN 'unknown_{c}'"""
            for c, parent in spec.links.items()
        )
        orphans = f"(FROM {name}_keyed EXCEPT FROM {name}_loaded)"
        selects.append(f"SELECT CASE {cases} END FROM {orphans} t")
    return f"SELECT '{name}' AS table_name, reason FROM ({_union_all(selects)})"


REJECTION_REASONS = f"""{WITH_LOAD}
SELECT *, count(*) AS row_count FROM ({_union_all(map(_rejected_rows_sql, LOAD_SPECS.values()))})
GROUP BY ALL"""

STOP_ROUTE_CALLS = f"""{WITH_FEED}
SELECT stop_id, route_short_name AS route_number, route_long_name AS route_name,
       count(DISTINCT (trip_id, stop_sequence)) AS call_count
FROM stop_times JOIN trips USING (trip_id) JOIN routes USING (route_id)
WHERE route_type = 3 GROUP BY ALL"""

# Accessibility study queries

_STUDY_CTES = rf"""
outlines AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(geom_wkt),
        '[-+]?([0-9]*[.][0-9]+|[0-9]+[.]?)(E[-+]?[0-9]+)?', 'n', 'g'), 'n\s+n', 'p', 'g'),
        '^\s+|\s*([(),])\s*', '\1', 'g'), '\(p,p,p(,p)+\)', 'r', 'g') AS outline
    FROM mesh_blocks
),
nested AS (
    SELECT mb_code21, if(geom_wkt ILIKE '%multi%', list_text, '[' || list_text || ']') AS list_text
    FROM (SELECT *, translate(regexp_replace(regexp_extract(geom_wkt, '(?s)\(.*\)'),
                                             '([^\s,()]+)\s+([^\s,()]+)', '[\1,\2]', 'g'),
                              '()', '[]') AS list_text
          FROM outlines
          WHERE replace(outline, ',r', '') SIMILAR TO 'POLYGON\(r\)|MULTIPOLYGON\((\(r\),)*\(r\)\)')
),
rings AS (
    FROM (SELECT mb_code21, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
          FROM (SELECT mb_code21, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part
                FROM (SELECT *, try_cast(list_text AS double[][][][]) AS parts FROM nested)))
    QUALIFY bool_and(ring[1] = ring[-1] AND list_bool_and(
        [abs(p[1]) <= 180 AND abs(p[2]) <= 90 FOR p IN ring])) OVER (PARTITION BY mb_code21)
),
edges AS (
    SELECT mb_code21, part_no, ring_no, ring[i][1] AS x0, ring[i][2] AS y0,
           ring[i + 1][1] AS x1, ring[i + 1][2] AS y1, x1 - x0 AS dx, y1 - y0 AS dy
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)
),
extents AS (
    SELECT mb_code21, max(part_no)::int AS part_count,
           (count(DISTINCT (part_no, ring_no)) - max(part_no))::int AS hole_count,
           (count(*) + count(DISTINCT (part_no, ring_no)))::int AS vertex_count,
           min(x0) AS min_lon, min(y0) AS min_lat, max(x0) AS max_lon, max(y0) AS max_lat
    FROM edges GROUP BY mb_code21
),
centres AS (
    SELECT mb_code21, min_lon + sum(turn * mx) / sum(turn * area) AS centroid_lon,
           min_lat + sum(turn * my) / sum(turn * area) AS centroid_lat
    FROM (SELECT mb_code21, min_lon, min_lat, sum(z) AS area,
                 sign(sum(z)) * if(ring_no = 1, 1, -1) AS turn,
                 sum(z * (x0 + x1 - 2 * min_lon)) / 3 AS mx,
                 sum(z * (y0 + y1 - 2 * min_lat)) / 3 AS my
          FROM (SELECT *, (x0 - min_lon) * dy - (y0 - min_lat) * dx AS z
                FROM edges JOIN extents USING (mb_code21))
          GROUP BY mb_code21, min_lon, min_lat, part_no, ring_no)
    GROUP BY mb_code21, min_lon, min_lat HAVING abs(sum(turn * area)) > 1e-15
),
points AS (
    SELECT stop_id, stop_name, if(valid, stop_lon, NULL) AS lon, if(valid, stop_lat, NULL) AS lat,
           'POINT(' || {_format_number_sql("lon")} || ' ' || {_format_number_sql("lat")} || ')' AS geom_wkt,
           if(valid, 7844, NULL) AS srid
    FROM (SELECT *, abs(stop_lon) <= 180 AND abs(stop_lat) <= 90 AS valid FROM stops_loaded)
),
holds AS (
    SELECT DISTINCT mb_code21, lon, lat
    FROM (SELECT mb_code21, lon, lat, part_no, ring_no,
                 bool_or(lon BETWEEN least(x0, x1) AND greatest(x0, x1)
                         AND lat BETWEEN least(y0, y1) AND greatest(y0, y1)
                         AND abs((lon - x0) * dy - (lat - y0) * dx) <= 1e-12 * (abs(dx) + abs(dy)))
                     AS touches,
                 count(*) FILTER ((y0 > lat) != (y1 > lat) AND lon < x0 + (lat - y0) * dx / dy)
                     % 2 = 1 AS encloses
          FROM (SELECT DISTINCT lon, lat FROM points)
               JOIN extents ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
               JOIN edges USING (mb_code21)
          GROUP BY ALL)
    GROUP BY mb_code21, lon, lat, part_no
    HAVING bool_or(touches) OR bool_and(encloses = (ring_no = 1))
),
region AS (
    SELECT * EXCLUDE geom_wkt FROM mesh_blocks WHERE lower(gcc_name21) ^@ 'greater melbourne'
),
studied AS (FROM region WHERE mb_cat21 IN ('Industrial', 'Primary Production')),
suburbs AS (SELECT mb_code_2021 AS mb_code21, sal_name_2021 AS suburb_name FROM block_suburbs),
served AS (
    SELECT DISTINCT stop_id, stop_name, lon, lat, geom_wkt, route_short_name AS route_number,
           route_long_name AS route_name, route_type,
           coalesce(MAP {VEHICLES}[route_type], 'Other') AS vehicle
    FROM routes_loaded JOIN trips_loaded USING (route_id) JOIN stop_times_loaded USING (trip_id)
         JOIN points USING (stop_id)
),
region_stops AS (
    SELECT served.* FROM served JOIN holds USING (lon, lat) SEMI JOIN region USING (mb_code21)
),
bus_stops AS (FROM region_stops WHERE route_type = 3),
density AS (
    SELECT mb_code21, mb_cat21, areasqkm21, count(stop_id) AS stop_count,
           count(DISTINCT stop_id) AS distinct_stops,
           if(areasqkm21 != 0, stop_count / areasqkm21, NULL) AS stop_density_per_km2
    FROM studied LEFT JOIN (holds JOIN bus_stops USING (lon, lat)) USING (mb_code21)
    GROUP BY mb_code21, mb_cat21, areasqkm21
),
views AS (
    SELECT mb_code21, stop_id, lon, lat,
           least(greatest(lon, min_lon), max_lon) AS at_lon,
           least(greatest(lat, min_lat), max_lat) AS at_lat
    FROM (FROM extents SEMI JOIN studied USING (mb_code21)),
         (SELECT DISTINCT stop_id, lon, lat FROM bus_stops)
),
pairs AS (
    SELECT mb_code21, stop_id, lon, lat, min(degrees) AS degrees, min(metres) AS metres,
           min(degrees) - min(min(degrees)) OVER (PARTITION BY mb_code21) > 1e-12 AS beaten_on_map,
           min(metres) - min(min(metres)) OVER (PARTITION BY mb_code21) > 1e-6 AS beaten_on_ground
    FROM (
        SELECT mb_code21, stop_id, lon, lat,
               sqrt((x0 + s * dx - lon) ** 2 + (y0 + s * dy - lat) ** 2) AS degrees,
               {_geodesic_distance_sql("lon", "lat", "(x0 + t * dx)", "(y0 + t * dy)")} AS metres
        FROM (SELECT *,
                     least(1, greatest(0, ((lon - x0) * dx + (lat - y0) * dy)
                                          / nullif(dx * dx + dy * dy, 0))) AS s,
                     least(1, greatest(0, ((x - x0) * dx * k + (y - y0) * dy)
                                          / nullif(dx * dx * k + dy * dy, 0))) AS t
              FROM (SELECT *, radians(lon - at_lon) AS turn, cos(radians(lat)) AS parallel,
                           at_lon + degrees(sin(turn)) * parallel / cos(radians(at_lat)) AS x,
                           lat + degrees(1 - cos(turn)) * parallel * sin(radians(at_lat)) AS y,
                           (cos(radians(at_lat)) * {_curvature_term_sql("at_lat")} / (1 - {_ECCENTRICITY_SQUARED})) ** 2 AS k
                    FROM views) JOIN edges USING (mb_code21))
        UNION ALL
        SELECT mb_code21, stop_id, lon, lat, 0, 0
        FROM holds JOIN bus_stops USING (lon, lat) SEMI JOIN studied USING (mb_code21))
    GROUP BY mb_code21, stop_id, lon, lat
),
nearest AS (
    SELECT density.* EXCLUDE distinct_stops, nearest_stop_m
    FROM density LEFT JOIN (
        SELECT mb_code21,
               first(metres ORDER BY beaten_on_map, stop_id, metres) AS nearest_stop_m
        FROM pairs GROUP BY ALL) USING (mb_code21)
),
score AS (
    SELECT *, {_round("(d_norm + m_norm) / 2", 4)} AS access_score
    FROM (SELECT * EXCLUDE (d, m),
                 (d - min(d) OVER ()) / nullif(max(d) OVER () - min(d) OVER (), 0) AS d_norm,
                 (max(m) OVER () - m) / nullif(max(m) OVER () - min(m) OVER (), 0) AS m_norm
          FROM (SELECT *, stop_density_per_km2 AS d, nearest_stop_m AS m FROM nearest))
),
from_centres AS (
    SELECT mb_code21, vehicle, route_number, route_name,
           {_geodesic_distance_sql("centroid_lon", "centroid_lat", "lon", "lat")} AS metres
    FROM centres, region_stops WHERE metres <= 800
),
coverage AS (
    SELECT mb_code21,
           mb_code21 IN (SELECT mb_code21 FROM pairs WHERE metres <= 400) AS covered_by_shape
    FROM studied
),
centre_coverage AS (
    SELECT mb_code21,
           mb_code21 IN (SELECT mb_code21 FROM from_centres WHERE metres <= 400 AND vehicle = 'Bus')
               AS covered_by_centroid
    FROM studied
)
"""

WITH_STUDY = f"""{WITH_FEED},
stops_loaded AS (FROM stops), stop_times_loaded AS (FROM stop_times_raw),
trips_loaded AS (FROM trips), routes_loaded AS (FROM routes),
{_STUDY_CTES}"""

WITH_LOADED_STUDY = f"{WITH_LOAD},{_STUDY_CTES}"

STOP_POINTS = f"{WITH_STUDY} SELECT stop_id, stop_name, geom_wkt, srid FROM points"
STOP_ROUTES = f"{WITH_STUDY} SELECT DISTINCT * EXCLUDE (lon, lat) FROM served"
REGION_BUS_STOPS = (
    f"{WITH_STUDY} SELECT * EXCLUDE (lon, lat, route_type) FROM bus_stops"
)

BLOCK_BOUNDARIES = f"""{WITH_STUDY}
SELECT mb_code21,
       CASE WHEN part_count IS NOT NULL THEN 'ok'
            WHEN words IS NULL OR words IN ([], ['EMPTY']) THEN 'missing'
            WHEN words[1] IN ('POINT', 'LINESTRING', 'POLYGON', 'MULTIPOINT', 'MULTILINESTRING',
                              'MULTIPOLYGON', 'GEOMETRYCOLLECTION')
                 AND words[2:] IN (['EMPTY'], ['Z', 'EMPTY'], ['M', 'EMPTY'], ['ZM', 'EMPTY'])
                 THEN 'missing'
            ELSE 'unreadable' END AS status,
       extents.* EXCLUDE mb_code21
FROM (SELECT *, regexp_extract_all(upper(geom_wkt), '[^[:space:]]+') AS words FROM mesh_blocks)
     LEFT JOIN extents USING (mb_code21)"""

BLOCK_CENTROIDS = f"""{WITH_STUDY}
SELECT mb_code21, centroid_lon, centroid_lat FROM mesh_blocks LEFT JOIN centres USING (mb_code21)"""

STOPS_IN_BLOCKS = f"""{WITH_STUDY}
SELECT DISTINCT stop_id, lon AS stop_lon, lat AS stop_lat, mb_code21, mb_cat21, suburb_name
FROM points LEFT JOIN holds USING (lon, lat) LEFT JOIN mesh_blocks USING (mb_code21)
     LEFT JOIN suburbs USING (mb_code21)
WHERE stop_id IS NOT NULL AND lon IS NOT NULL"""

CELL_LOADS = f"""{WITH_STUDY}
SELECT cell_x::int AS cell_x, cell_y::int AS cell_y,
       count(mb_code21) AS block_count, count(srid) AS stop_count
FROM (SELECT *, unnest(generate_series(floor(min_lat * 128)::int, floor(max_lat * 128)::int))
                    AS cell_y
      FROM (SELECT *, unnest(generate_series(floor(min_lon * 128)::int, floor(max_lon * 128)::int))
                          AS cell_x FROM extents)
      UNION ALL BY NAME
      SELECT floor(lon * 128) AS cell_x, floor(lat * 128) AS cell_y, srid
      FROM points WHERE lon IS NOT NULL)
GROUP BY 1, 2"""

STOP_DENSITY = f"{WITH_STUDY} FROM density ORDER BY stop_density_per_km2, mb_code21"

STOP_DISTANCES = f"""{WITH_STUDY}
SELECT mb_code21, stop_id, min(metres) AS distance_m FROM pairs WHERE metres <= 400 GROUP BY ALL"""

COVERAGE_BY_SHAPE = f"{WITH_STUDY} FROM coverage flags(mb_code21, covered_400m)"
COVERAGE_BY_CENTROID = (
    f"{WITH_STUDY} FROM centre_coverage flags(mb_code21, covered_400m)"
)

COVERAGE_BY_MAP_UNITS = f"""{WITH_STUDY}
SELECT mb_code21, mb_code21 IN (SELECT mb_code21 FROM pairs WHERE degrees <= 400) AS covered
FROM studied"""

NEAREST_STOP = f"{WITH_STUDY} FROM nearest"

NEAREST_STOP_BY_METRES = f"""{WITH_STUDY}
SELECT mb_code21, first(stop_id ORDER BY beaten_on_ground, stop_id) AS stop_id,
       min(metres) AS nearest_stop_m
FROM studied LEFT JOIN pairs USING (mb_code21) GROUP BY mb_code21"""

NEAREST_DISAGREEMENTS = f"""{WITH_STUDY}
SELECT mb_code21, first(stop_id ORDER BY beaten_on_map, stop_id) AS map_stop_id,
       first(metres ORDER BY beaten_on_map, stop_id, metres) AS map_stop_m,
       first(stop_id ORDER BY beaten_on_ground, stop_id) AS ground_stop_id,
       min(metres) AS ground_stop_m, {_round("map_stop_m - ground_stop_m", 2)} AS overstated_m
FROM pairs GROUP BY 1 HAVING overstated_m > 0 ORDER BY overstated_m DESC, 1"""

ACCESS_SCORE = f"{WITH_STUDY} SELECT * EXCLUDE (areasqkm21, stop_count) FROM score"

BLOCK_OVERVIEW = f"""{WITH_STUDY}
SELECT mb_code21, mb_cat21, suburb_name, stop_count, stop_density_per_km2, covered_by_shape,
       covered_by_centroid, nearest_stop_m, access_score
FROM score NATURAL JOIN coverage NATURAL JOIN centre_coverage NATURAL LEFT JOIN suburbs"""

SUBURB_CONCENTRATION = f"""{WITH_STUDY}
SELECT suburb_name, count(*) AS industrial_blocks, {_round("sum(areasqkm21)", 2)} AS area_km2
FROM studied NATURAL JOIN suburbs GROUP BY 1 HAVING count(*) >= 10 ORDER BY 2 DESC, 1 LIMIT 20"""

DENSEST_BLOCKS = f"""{WITH_STUDY}
SELECT * EXCLUDE distinct_stops FROM density ORDER BY 5 DESC NULLS FIRST, 1 LIMIT 10"""


def _density_class_sql(condition: str, aggregates: str) -> str:
    return f"""{WITH_STUDY}
SELECT suburb_name, count(*) AS industrial_blocks, {_round("avg(d)", 2)} AS avg_density, {aggregates}
FROM (SELECT *, stop_density_per_km2 AS d FROM density) NATURAL JOIN suburbs
WHERE {condition} GROUP BY 1 HAVING count(*) >= 3"""


_TOTAL_STOPS = "sum(stop_count)::bigint AS total_stops"

HIGH_DENSITY_SUBURBS = (
    _density_class_sql(
        "d > 10", f"{_round('max(d)', 2)} AS max_density, {_TOTAL_STOPS}"
    )
    + " ORDER BY 3 DESC, 1 LIMIT 15"
)
MID_DENSITY_SUBURBS = (
    _density_class_sql("d >= 3 AND d <= 8", _TOTAL_STOPS) + " ORDER BY 3 DESC, 1"
)
LOW_DENSITY_SUBURBS = (
    _density_class_sql(
        "d < 2", "count(*) FILTER (stop_count = 0) AS blocks_with_zero_stops"
    )
    + " ORDER BY 2 DESC, 1 LIMIT 20"
)

COVERAGE_SUMMARY = WITH_STUDY + _union_all(
    f"""SELECT '{method}' AS method, count(*) AS total_blocks,
               sum(covered::int)::bigint AS covered_blocks,
               total_blocks - covered_blocks AS uncovered_blocks,
               {_round("covered_blocks / total_blocks", 4)} AS coverage_rate_400m,
               {_round("100 * covered_blocks / total_blocks", 2)} AS coverage_rate_percent
        FROM {table} flags(mb_code21, covered)"""
    for method, table in (("shape", "coverage"), ("centroid", "centre_coverage"))
)

COVERAGE_GAPS = f"""{WITH_STUDY}
SELECT suburb_name, count(*) AS total_blocks,
       count(*) FILTER (NOT covered_by_shape) AS uncovered_blocks,
       {_round("100 * uncovered_blocks / total_blocks", 1)} AS uncovered_rate_percent
FROM coverage NATURAL JOIN suburbs
GROUP BY 1 HAVING uncovered_blocks >= 5 ORDER BY 3 DESC, 1 LIMIT 15"""

FARTHEST_BLOCKS = f"""{WITH_STUDY}
SELECT mb_code21, nearest_stop_m, stop_density_per_km2
FROM nearest ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 10"""

ISOLATED_BLOCKS = f"""{WITH_STUDY}
SELECT (row_number() OVER (ORDER BY nearest_stop_m DESC NULLS FIRST, mb_code21))::int
           AS isolation_rank,
       mb_code21, suburb_name, {_round("nearest_stop_m", 2)} AS distance_m,
       {_round("nearest_stop_m", 0)} AS distance_whole_m,
       {_round("stop_density_per_km2", 2)} AS stop_density,
       {_round("stop_density_per_km2", 1)} AS stop_density_short
FROM nearest NATURAL JOIN suburbs ORDER BY 1 LIMIT 10"""

DISTANCE_STATS = f"""{WITH_STUDY}
SELECT count(*) AS total_blocks, {_round("avg(m)", 2)} AS mean_distance_m,
       {_round("median(m)", 2)} AS median_distance_m, {_round("min(m)", 2)} AS min_distance_m,
       {_round("max(m)", 2)} AS max_distance_m
FROM (SELECT nearest_stop_m AS m FROM nearest)"""

SUBURBS_BEYOND_800M = f"""{WITH_STUDY}
SELECT suburb_name, count(*) AS blocks_beyond_800m,
       {_round("avg(nearest_stop_m)", 2)} AS avg_distance_m,
       {_round("max(nearest_stop_m)", 2)} AS max_distance_m
FROM nearest NATURAL JOIN suburbs WHERE nearest_stop_m > 800 GROUP BY 1 ORDER BY 2 DESC, 1"""

DISTANCE_BANDS = f"""{WITH_STUDY}
SELECT ['0-200m (Excellent)', '200-400m (Good)', '400-600m (Moderate)', '600-800m (Poor)',
        '800m+ (Very Poor)'][greatest(1, least(5, ceil(nearest_stop_m / 200)))::int]
           AS distance_category,
       count(*) AS block_count, {_round("avg(nearest_stop_m)", 2)} AS avg_distance_m
FROM nearest GROUP BY 1 ORDER BY 3"""

_BEST_SUBURBS = f"""
SELECT suburb_name, count(*) AS block_count, {_round("avg(access_score)", 4)} AS avg_score,
       min(access_score) AS min_score, max(access_score) AS max_score
FROM score NATURAL JOIN suburbs
GROUP BY 1 HAVING block_count >= 3 ORDER BY 3 DESC NULLS FIRST, 1 LIMIT 15"""

SUBURB_SCORES = WITH_STUDY + _BEST_SUBURBS
SUBURB_SCORES_AFTER_LOAD = WITH_LOADED_STUDY + _BEST_SUBURBS

TOP_SCORED_BLOCKS = f"""{WITH_STUDY}
SELECT (row_number() OVER (ORDER BY access_score DESC NULLS FIRST, mb_code21))::int AS rank,
       mb_code21, access_score AS score, suburb_name AS suburb,
       {_round("stop_density_per_km2", 2)} AS density, {_round("nearest_stop_m", 0)} AS distance_m
FROM score NATURAL JOIN suburbs ORDER BY 1 LIMIT 10"""

COUNCIL_SUMMARY = f"""{WITH_STUDY}
SELECT lga_code_2021, lga_name_2021, count(*) AS block_count, {_TOTAL_STOPS},
       count(*) FILTER (covered_by_centroid) AS covered_blocks,
       median(nearest_stop_m) AS median_distance_m, avg(access_score) AS avg_score
FROM score NATURAL JOIN centre_coverage NATURAL LEFT JOIN
     (SELECT DISTINCT mb_code_2021 AS mb_code21, lga_code_2021, lga_name_2021 FROM lga)
GROUP BY 1, 2"""

_WITHIN_RADII = ", ".join(
    f"count(DISTINCT mb_code21) FILTER (metres <= {radius}) AS within_{radius}m"
    for radius in (200, 400, 600, 800)
)

LAND_USE_COVERAGE = f"""{WITH_STUDY}
SELECT mb_cat21, count(DISTINCT mb_code21) AS total_blocks, {_WITHIN_RADII}
FROM region NATURAL LEFT JOIN (FROM from_centres WHERE vehicle = 'Bus') GROUP BY 1"""


def _exclusive_coverage_sql(group_columns: str, among: str) -> str:
    return f"""{WITH_STUDY}
SELECT {group_columns}, count(DISTINCT stop_id) AS stop_count, count(mb_code21) AS covered_blocks,
       count(*) FILTER (services = 1) AS sole_blocks
FROM (FROM region_stops WHERE {among}
      UNION ALL BY NAME
      SELECT *, count(*) OVER (PARTITION BY mb_code21) AS services
      FROM (SELECT DISTINCT mb_code21, {group_columns}
            FROM from_centres SEMI JOIN studied USING (mb_code21)
            WHERE metres <= 400 AND {among}))
GROUP BY {group_columns}"""


COVERAGE_BY_VEHICLE = _exclusive_coverage_sql("vehicle", among="true")
COVERAGE_BY_ROUTE = _exclusive_coverage_sql(
    "route_number, route_name", among="vehicle = 'Bus'"
)

KEYED_TIMETABLE_READS = f"""{WITH_LOAD}
SELECT 'stop' AS request, trip_id, stop_sequence, stop_id, arrival_time, departure_time,
       route_id, service_id, trip_headsign
FROM stop_times_loaded JOIN trips_loaded USING (trip_id) WHERE stop_id IN ('1000', '1165')
UNION ALL BY NAME
SELECT 'route' AS request, trip_id, route_id, service_id, trip_headsign
FROM trips_loaded WHERE route_id IN ('3-0000001-1', '3-0000004-1')"""

ROUTE_PATHS = f"""{WITH_LOAD},
steps AS (
    SELECT shape_id, shape_pt_sequence, shape_pt_lon AS x, shape_pt_lat AS y,
           lag(x, 1, x) OVER path AS x0, lag(y, 1, y) OVER path AS y0
    FROM shapes_loaded WHERE abs(shape_pt_lon) <= 180 AND abs(shape_pt_lat) <= 90
    WINDOW path AS (PARTITION BY shape_id ORDER BY shape_pt_sequence)
),
lines AS (
    SELECT shape_id, count(*) AS n, sum({_geodesic_distance_sql("x0", "y0", "x", "y")}) AS metres,
           string_agg({_format_number_sql("x")} || ' ' || {_format_number_sql("y")}, ','
                      ORDER BY shape_pt_sequence) AS listed
    FROM steps GROUP BY shape_id
)
SELECT shape_id, coalesce(n, 0) AS point_count,
       if(n > 1, 'LINESTRING(' || listed || ')', NULL) AS geom_wkt,
       if(n > 1, metres, NULL) AS length_m,
       count(trip_id) AS trip_count, count(DISTINCT route_id) AS route_count
FROM (SELECT DISTINCT shape_id FROM shapes_loaded)
     LEFT JOIN lines USING (shape_id) LEFT JOIN trips_loaded USING (shape_id)
GROUP BY ALL"""

SERVICE_FREQUENCY = f"""{WITH_LOAD},
dates AS (
    SELECT service_id, day::date AS day
    FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
          FROM calendar_loaded)
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(day)] = 1
    UNION SELECT service_id, date FROM calendar_dates_loaded WHERE exception_type = 1
    EXCEPT SELECT service_id, date FROM calendar_dates_loaded WHERE exception_type = 2
),
visits AS (
    SELECT mb_code21, trip_id, service_id, min(seconds) AS earliest, max(seconds) AS latest
    FROM (SELECT *, if(departure_time SIMILAR TO '[0-9]?[0-9](:[0-5][0-9]){{2}}',
                       departure_time[:-7]::int * 3600 + departure_time[-5:-4]::int * 60
                       + departure_time[-2:]::int, NULL) AS seconds
          FROM stop_times_loaded)
         JOIN trips_loaded USING (trip_id) JOIN routes_loaded USING (route_id)
         JOIN ({STOP_DISTANCES}) USING (stop_id)
    WHERE route_type = 3 GROUP BY ALL
),
runs AS (
    SELECT *, if(isodow(day) < 6, 'weekday', lower(dayname(day))) AS day_type
    FROM visits JOIN dates USING (service_id)
)
SELECT mb_code21, day_type, count(trip_id) AS trip_runs, count(DISTINCT day) AS served_days,
       min(earliest) AS first_departure_s, max(latest) AS last_departure_s
FROM ({WITH_STUDY} SELECT mb_code21, unnest(['weekday', 'saturday', 'sunday']) AS day_type
      FROM studied) LEFT JOIN runs USING (mb_code21, day_type)
GROUP BY ALL"""


def _clip_interval_sql(start: str, delta: str, low: float, high: float) -> str:
    """Build SQL for the parametric interval in which an edge lies within the bounds on one axis.

    The parameter runs from 0 at the start of the edge to 1 at its end.
    """
    return f"""if({delta} = 0, if({start} BETWEEN {low} AND {high}, [0, 1], [1, 0]),
                  list_sort([({low} - {start}) / {delta}, ({high} - {start}) / {delta}]))"""


MAP_WINDOW_FEATURES = f"""{WITH_STUDY},
in_window AS (
    SELECT mb_code21
    FROM (SELECT mb_code21, part_no, ring_no,
                 bool_or(greatest(0, xs[1], ys[1]) <= least(1, xs[2], ys[2])) AS touches,
                 count(*) FILTER ((y0 > -37.81) != (y1 > -37.81)
                                  AND 145 < x0 + (-37.81 - y0) * dx / dy) % 2 = 1 AS encloses
          FROM (SELECT *, {_clip_interval_sql("x0", "dx", 144.97, 145.04)} AS xs,
                       {_clip_interval_sql("y0", "dy", -37.83, -37.79)} AS ys FROM edges)
          GROUP BY ALL)
    GROUP BY mb_code21, part_no HAVING bool_or(touches) OR bool_and(encloses = (ring_no = 1))
)
SELECT 'block' AS layer, mb_code21 AS feature_id, region.mb_cat21, stop_count, access_score
FROM region SEMI JOIN in_window USING (mb_code21) LEFT JOIN score USING (mb_code21)
UNION ALL
SELECT 'stop', stop_id, NULL, count(*), NULL FROM bus_stops
WHERE lon BETWEEN 144.97 AND 145.04 AND lat BETWEEN -37.83 AND -37.79 GROUP BY stop_id"""
