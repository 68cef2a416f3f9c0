"""Zone documents: an ordered mapping of zone name to box, where order is precedence.

The document is parsed with ``from_json`` into a map for the box values, while the
order of names is taken from ``json_object_keys``, which lists the outermost keys in
document order. Extra keys inside a box (sub-zones, notes) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.sql import with_views

_BOX = "struct<tl_x double, tl_y double, br_x double, br_y double>"


def zone_boxes_from_json(docs: DataFrame, body: str = "body", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per top-level name of each JSON document in column ``body``."""
    boxes = F.from_json(F.col(body), f"map<string, {_BOX}>")
    names = F.coalesce(F.json_object_keys(F.col(body)), F.map_keys(boxes))
    exploded = docs.select(*keys, boxes.alias("_boxes"), F.posexplode(names).alias("priority", "zone"))
    box = F.col("_boxes")[F.col("zone")]
    return exploded.select(
        *keys,
        F.col("priority").cast("int").alias("priority"),
        "zone",
        box["tl_x"].alias("tl_x"),
        box["tl_y"].alias("tl_y"),
        box["br_x"].alias("br_x"),
        box["br_y"].alias("br_y"),
    )


def read_zone_document(zone_documents: DataFrame) -> DataFrame:
    """Every document's boxes: doc_id, priority, zone, tl_x, tl_y, br_x, br_y."""
    return zone_boxes_from_json(zone_documents)


def latest_zone_boxes(zone_documents: DataFrame) -> DataFrame:
    """Boxes of the newest document (greatest doc_id), without doc_id."""
    newest = zone_documents.orderBy(F.col("doc_id").desc()).limit(1)
    return read_zone_document(newest).drop("doc_id")


def with_document_in_force(rows: DataFrame, zone_documents: DataFrame, at: str) -> DataFrame:
    """Adds the ``doc_id`` of the document that applied at the time in column ``at``: the one
    fetched last until then (ties: the greatest id), or else the first ever fetched (ties:
    the smallest id).

    There is one document for each change of the zones, so all fit into an array that
    every row searches, and no join is needed."""
    fetched = zone_documents.select(F.collect_list(F.struct("fetched_ts", "doc_id"))).scalar()
    until = F.filter("_fetched", lambda document: document["fetched_ts"] <= F.col(at))
    found = F.coalesce(F.array_max(until), F.array_min("_fetched"))["doc_id"]
    return rows.withColumn("_fetched", fetched).select(*rows.columns, found.alias("doc_id"))


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Boxes of a landed zone document: one JSON object of name to box in a file."""
    doc = spark.read.text(path, wholetext=True).withColumnRenamed("value", "body")
    return zone_boxes_from_json(doc, keys=())


def zone_document_diff(zone_documents: DataFrame) -> DataFrame:
    """For each document after the first, each zone name's change from the previous
    version: added, removed, moved (same bounds, other priority), resized or same."""
    versions = zone_documents.select("doc_id").distinct()
    previous = versions.select(
        "doc_id", F.lag("doc_id").over(Window.orderBy("doc_id")).alias("previous_doc_id")
    ).where(F.col("previous_doc_id").isNotNull())
    boxes = read_zone_document(zone_documents)
    new = boxes.alias("n")
    old = boxes.alias("o")
    pairs = previous.alias("p")
    cur = pairs.join(new, F.col("n.doc_id") == F.col("p.doc_id")).select(
        F.col("p.doc_id").alias("doc_id"), "previous_doc_id", F.col("n.zone").alias("zone"),
        F.col("n.priority").alias("new_priority"), F.struct("n.tl_x", "n.tl_y", "n.br_x", "n.br_y").alias("new_box"),
    )
    prev = pairs.join(old, F.col("o.doc_id") == F.col("p.previous_doc_id")).select(
        F.col("p.doc_id").alias("doc_id"), "previous_doc_id", F.col("o.zone").alias("zone"),
        F.col("o.priority").alias("old_priority"), F.struct("o.tl_x", "o.tl_y", "o.br_x", "o.br_y").alias("old_box"),
    )
    both = cur.join(prev, ["doc_id", "previous_doc_id", "zone"], "full_outer")
    change = (
        F.when(F.col("old_priority").isNull(), "added")
        .when(F.col("new_priority").isNull(), "removed")
        .when(~F.col("new_box").eqNullSafe(F.col("old_box")), "resized")
        .when(F.col("new_priority") != F.col("old_priority"), "moved")
        .otherwise("same")
    )
    return both.select("doc_id", "previous_doc_id", "zone", change.alias("change"), "old_priority", "new_priority")


# Reference SQL (DuckDB) for the zone-document queries.
READ_ZONE_DOCUMENT_SQL = with_views("SELECT * FROM zone_boxes", "zone_boxes")

ZONE_DOCUMENT_DIFF_SQL = with_views(
    """
WITH v AS (SELECT doc_id, lag(doc_id) OVER (ORDER BY doc_id) AS previous_doc_id FROM (SELECT DISTINCT doc_id FROM zone_documents)),
n AS (SELECT v.doc_id, v.previous_doc_id, b.* EXCLUDE (doc_id) FROM v JOIN zone_boxes b ON b.doc_id = v.doc_id
      WHERE v.previous_doc_id IS NOT NULL),
o AS (SELECT v.doc_id, v.previous_doc_id, b.* EXCLUDE (doc_id) FROM v JOIN zone_boxes b ON b.doc_id = v.previous_doc_id)
SELECT coalesce(n.doc_id, o.doc_id) AS doc_id, coalesce(n.previous_doc_id, o.previous_doc_id) AS previous_doc_id,
       coalesce(n.zone, o.zone) AS zone,
       CASE WHEN o.zone IS NULL THEN 'added' WHEN n.zone IS NULL THEN 'removed'
            WHEN n.tl_x IS DISTINCT FROM o.tl_x OR n.tl_y IS DISTINCT FROM o.tl_y OR n.br_x IS DISTINCT FROM o.br_x
                 OR n.br_y IS DISTINCT FROM o.br_y THEN 'resized'
            WHEN n.priority <> o.priority THEN 'moved' ELSE 'same' END AS change,
       o.priority AS old_priority, n.priority AS new_priority
FROM n FULL OUTER JOIN o ON n.doc_id = o.doc_id AND n.zone = o.zone
""",
    "zone_boxes",
)
