"""Tracks with few points that stay close to the full ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.plans.tracks import flight_tracks
from aerolake.schema import EARTH_RADIUS_KM

MOST_OFF_KM = 1.0

_SCHEMA = "id string, points array<struct<time: bigint, latitude: double, longitude: double, altitude: bigint>>, track_points int"


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Positions as points of the unit sphere, where the antimeridian is no special place."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def _angle(points: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.arctan2(np.linalg.norm(np.cross(points, end), axis=-1), points @ end)


def km_off(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance of points from the shorter great-circle arc between two places."""
    ends = np.minimum(_angle(points, start), _angle(points, end))
    normal = np.cross(start, end)
    length = np.linalg.norm(normal)
    if length < 1e-12:
        return ends * EARTH_RADIUS_KM
    beside = (points @ np.cross(normal, start) >= 0) & (points @ np.cross(normal, end) <= 0)
    return np.where(beside, np.arcsin(np.clip(np.abs(points @ normal) / length, 0, 1)), ends) * EARTH_RADIUS_KM


def kept_points(vectors: np.ndarray, most_km: float = MOST_OFF_KM) -> list[int]:
    """Places of the points to keep, always with the first and the last.

    A stretch that strays too far is cut at its farthest point, and its parts are looked at
    in turn. Later cuts can make an earlier one needless, so points that can go on their
    own are dropped until there is none."""
    last = len(vectors) - 1
    if last < 2:
        return list(range(last + 1))
    kept, stretches = {0, last}, [(0, last)]
    while stretches:
        start, end = stretches.pop()
        if end - start > 1:
            off = km_off(vectors[start + 1 : end], vectors[start], vectors[end])
            if off.max() > most_km:
                middle = start + 1 + int(off.argmax())
                kept.add(middle)
                stretches += [(start, middle), (middle, end)]
    places, at = sorted(kept), 1
    while at < len(places) - 1:
        start, end = places[at - 1], places[at + 1]
        if km_off(vectors[start + 1 : end], vectors[start], vectors[end]).max() <= most_km:
            del places[at]
            at = max(1, at - 1)  # the point before has a new neighbour
        else:
            at += 1
    return places


def simplified_tracks(clean: DataFrame, most_km: float = MOST_OFF_KM) -> DataFrame:
    """Each flight's track with as many points left out as possible one by one, so that none
    of them lies more than ``most_km`` from the line between its kept neighbours.

    ``track_points`` is the number of points before."""

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tracks = batch.column(1)
            points = tracks.flatten()
            vectors = unit_vectors(*(points.field(name).to_numpy(zero_copy_only=False) for name in ("latitude", "longitude")))
            ends = np.concatenate([[0], np.cumsum(tracks.value_lengths().to_numpy(zero_copy_only=False))])
            places = [start + np.array(kept_points(vectors[start:end], most_km), int) for start, end in zip(ends[:-1], ends[1:])]
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in places])])
            chosen = points.take(pa.array(np.concatenate([np.zeros(0, int), *places])))
            thinned = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), chosen)
            yield pa.record_batch([batch.column(0), thinned, batch.column(2)], ["id", "points", "track_points"])

    return flight_tracks(clean).mapInArrow(thin, _SCHEMA)
