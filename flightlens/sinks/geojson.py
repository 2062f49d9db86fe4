"""GeoJSON features of the fleet view and the sector dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.text import anomaly_summary, name_or_unknown
from flightlens.functions.time import iso_utc
from flightlens.operators.feed import EVIDENCE_FIELDS

_KEEP_NULLS = {"ignoreNullFields": "false"}


def flights_geojson(feed: DataFrame) -> DataFrame:
    """``icao24, feature``: one Point feature per aircraft. Null properties
    are written; only flagged flights carry the ``anomaly`` property."""
    geometry = F.struct(F.lit("Point").alias("type"),
                        F.array("longitude", "latitude").alias("coordinates"))
    base = [F.col("icao24"), F.col("callsign"), F.col("velocity"), F.col("heading"),
            iso_utc("last_contact").alias("last_contact"), F.col("sector"),
            F.col("sector_code"), F.col("is_anomaly")]
    anomaly = F.struct(*[F.col("anomaly")[c].alias(c) for c in EVIDENCE_FIELDS],
                       iso_utc(F.col("anomaly.detected_at")).alias("detected_at"),
                       F.col("anomaly.summary").alias("summary"))

    def feature(props):
        return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                                  F.struct(*props).alias("properties")), _KEEP_NULLS)

    return feed.select("icao24", F.when(F.col("is_anomaly"), feature(base + [anomaly.alias("anomaly")]))
                       .otherwise(feature(base)).alias("feature"))


def sectors_geojson(sectors: DataFrame) -> DataFrame:
    """``code, feature``: one Polygon feature per sector, rings as written."""
    coords = F.transform("rings", lambda r: F.transform(r, lambda p: F.array(p.x, p.y)))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.struct("code", "name").alias("properties")), _KEEP_NULLS)
    return sectors.select("code", feature.alias("feature"))


def tracks_geojson(latest: DataFrame, recent: DataFrame) -> DataFrame:
    """``icao24, feature``: the positions in ``recent`` of each aircraft in ``latest`` as a LineString,
    oldest first. A single position makes no line, so its geometry is null. A track holds at most
    one position per second of the window that ``recent`` covers."""
    tracks = recent.groupBy("icao24").agg(
        F.array_sort(F.collect_list(F.struct("last_contact", "longitude", "latitude"))).alias("points"))
    line = F.struct(F.lit("LineString").alias("type"),
                    F.transform("points", lambda p: F.array(p.longitude, p.latitude)).alias("coordinates"))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.when(F.size("points") > 1, line).alias("geometry"),
        F.struct("icao24", name_or_unknown("callsign").alias("callsign")).alias("properties")), _KEEP_NULLS)
    return latest.select("icao24", "callsign").join(tracks, "icao24").select("icao24", feature.alias("feature"))


def anomalies_geojson(events: DataFrame, places: DataFrame) -> DataFrame:
    """``icao24, last_contact, feature``: one Point per event where ``places`` has its observation;
    the geometry is null where it has none."""
    key = ["icao24", "last_contact"]
    # Only the places of these few events are joined, so the stored history is not shuffled.
    found = (places.join(events.select(*key), key, "left_semi").dropDuplicates(key)
             .select(*key, F.struct(F.lit("Point").alias("type"),
                                    F.array("longitude", "latitude").alias("coordinates")).alias("geometry")))
    properties = F.struct(
        "icao24", name_or_unknown("callsign").alias("callsign"), iso_utc("last_contact").alias("last_contact"),
        *EVIDENCE_FIELDS, iso_utc("detected_at").alias("detected_at"),
        anomaly_summary("implied_accel", "time_gap_seconds", "threshold").alias("summary"))
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), "geometry", properties.alias("properties")), _KEEP_NULLS)
    return events.join(found, key, "left").select(*key, feature.alias("feature"))


def feature_collection(features: DataFrame, order_col: str) -> DataFrame:
    """One row holding the FeatureCollection document, features ordered by
    ``order_col``. The document is a single file by nature; its size is that
    of the published view (active aircraft or sectors), not of history."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("k"),
                                                   F.col("feature").alias("f"))))
    body = F.concat_ws(",", F.transform(ordered, lambda s: s.f))
    return features.agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                 F.coalesce(body, F.lit("")), F.lit("]}")).alias("document"))


def write_feature_collection(features: DataFrame, order_col: str, path: str) -> None:
    """Write the FeatureCollection document as one text file under ``path``."""
    feature_collection(features, order_col).write.mode("errorifexists").text(path)
