"""Reference SQL (DuckDB dialect) for the shared row sets, used to check the Spark
plans against an independent engine.

Each query's own reference SQL sits beside its code and is composed from these
named row sets with :func:`with_views`.
"""

from __future__ import annotations

from aerolake.schema import DOUBLE_FIELDS, LONG_FIELDS, SENTINELS, SERVICE_FIELDS, STRING_FIELDS


def _json_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    if name in STRING_FIELDS:
        return f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) END AS {name}"
    if name in LONG_FIELDS:
        return (
            f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(j, {path}) AS BIGINT) END AS {name}"
        )
    return (
        f"CASE WHEN regexp_matches(line, '\"{name}\"\\s*:\\s*NaN') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END AS {name}"
    )


_FIELDS = ", ".join(SERVICE_FIELDS)
_STRICT = "regexp_replace(line, '(:\\s*)[-+]?(NaN|Infinity)\\b', '\\1null', 'g')"

# Distinct landed lines with the reason a line cannot be read (null when it is a JSON object).
CLASSIFIED_LINES_SQL = f"""
SELECT snapshot_id, line_no, line,
       CASE WHEN trim(line, ' \t\r\n') = '' THEN 'empty'
            WHEN json_valid({_STRICT}) AND json_type({_STRICT}) = 'OBJECT' THEN NULL
            WHEN json_valid({_STRICT}) THEN 'not_object'
            ELSE 'not_json' END AS reason
FROM (SELECT snapshot_id, line_no, any_value(line) AS line FROM landed_lines GROUP BY snapshot_id, line_no)
"""

# Good landed records with the 18 fields read by exact key and JSON type.
PARSED_LINES_SQL = f"""
SELECT snapshot_id, line_no, {", ".join(_json_field(f) for f in SERVICE_FIELDS)}
FROM (SELECT snapshot_id, line_no, line, CAST({_STRICT} AS JSON) AS j FROM classified_lines WHERE reason IS NULL)
"""

# Format of each snapshot's first delivery.
_FIRST_FORMAT = "SELECT snapshot_id, arg_min(format, (landed_ts, taken_ts)) AS format FROM snapshot_manifests GROUP BY 1"

# Raw rows of every listed snapshot: Parquet snapshots from flight_reports, JSON-lines
# snapshots from their parsed lines.
RAW_FLIGHTS_SQL = f"""
SELECT snapshot_id, {_FIELDS} FROM flight_reports
WHERE snapshot_id IN (SELECT snapshot_id FROM ({_FIRST_FORMAT}) WHERE format = 'parquet')
UNION ALL
SELECT snapshot_id, {_FIELDS} FROM parsed_lines
WHERE snapshot_id IN (SELECT snapshot_id FROM ({_FIRST_FORMAT}) WHERE format = 'jsonl')
"""

_SENTINEL_LIST = ", ".join("'" + s + "'" for s in SENTINELS)
_COMPLETE = " AND ".join(
    [f"{f} IS NOT NULL" for f in SERVICE_FIELDS]
    + [f"NOT isnan({f})" for f in DOUBLE_FIELDS]
    + [f"{f} NOT IN ({_SENTINEL_LIST})" for f in STRING_FIELDS]
)

# Clean rows: no null, NaN or sentinel in any service field.
CLEAN_FLIGHTS_SQL = f"SELECT * FROM raw_flights WHERE {_COMPLETE}"

# Boxes of every zone document, in document order.
ZONE_BOXES_SQL = """
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS priority, zone,
       CAST(json_extract(box, '$.tl_x') AS DOUBLE) AS tl_x, CAST(json_extract(box, '$.tl_y') AS DOUBLE) AS tl_y,
       CAST(json_extract(box, '$.br_x') AS DOUBLE) AS br_x, CAST(json_extract(box, '$.br_y') AS DOUBLE) AS br_y
FROM (SELECT doc_id, zone, pos, json_extract(body, '$."' || zone || '"') AS box
      FROM (SELECT doc_id, body, unnest(json_keys(body)) AS zone, generate_subscripts(json_keys(body), 1) AS pos
            FROM zone_documents))
"""

LATEST_ZONE_BOXES_SQL = "SELECT * FROM zone_boxes WHERE doc_id = (SELECT max(doc_id) FROM zone_documents)"

_VIEWS = {
    "classified_lines": CLASSIFIED_LINES_SQL,
    "parsed_lines": PARSED_LINES_SQL,
    "raw_flights": RAW_FLIGHTS_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "zone_boxes": ZONE_BOXES_SQL,
    "latest_zone_boxes": LATEST_ZONE_BOXES_SQL,
}


def zone_of(x: str, y: str, boxes: str = "latest_zone_boxes") -> str:
    """SQL expression: first box by priority containing (x, y), else 'other'."""
    return (
        f"COALESCE((SELECT z.zone FROM {boxes} z WHERE z.tl_x <= {x} AND {x} <= z.br_x "
        f"AND z.br_y <= {y} AND {y} <= z.tl_y ORDER BY z.priority LIMIT 1), 'other')"
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN ({a}) > 1.0 THEN 1.0 ELSE ({a}) END)))"


def with_views(body: str, *names: str) -> str:
    """Prefix ``body`` with the named shared row sets (and what they depend on)."""
    order = list(_VIEWS)
    needed = set(names)
    deps = {
        "parsed_lines": {"classified_lines"},
        "raw_flights": {"parsed_lines"},
        "clean_flights": {"raw_flights"},
        "latest_zone_boxes": {"zone_boxes"},
    }
    changed = True
    while changed:
        changed = False
        for n in list(needed):
            for d in deps.get(n, ()):
                if d not in needed:
                    needed.add(d)
                    changed = True
    ctes = ",\n".join(f"{n} AS ({_VIEWS[n]})" for n in order if n in needed)
    if not ctes:
        return body
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
