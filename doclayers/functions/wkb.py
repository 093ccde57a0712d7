"""Geometries in the standard binary format (OGC well-known binary).

Spark's functions can't take a double apart into bytes, so whole Arrow batches are
encoded with array operations; no value passes through Python one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: By layer kind: geometry type, bytes of a geometry's, a part's and a ring's header, and the type of its parts.
POINT, LINES, POLYGONS = "point", "linestring", "multipolygon"
FORMATS = {POINT: (1, 5, 0, 0, 0), LINES: (5, 9, 9, 0, 2), POLYGONS: (6, 9, 9, 4, 3)}
GEOMETRY_TYPES = {"p": "Point", "l": "MultiLineString", "m": "MultiPolygon"}


def _level(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each list begins and ends among the items, and the items."""
    ends = lists.offsets.to_numpy().astype(np.int64)
    return ends - ends[0], lists.flatten()


def _put(out: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Writes each row of little-endian ``values`` at its place."""
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    out[at[:, None] + np.arange(width)] = np.ascontiguousarray(values).view(np.uint8).reshape(len(at), width)


def _encode(geometries: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all geometries, one after another, and where each begins and ends."""
    number, geometry_header, part_header, ring_header, part_number = FORMATS[kind]
    parts, below = _level(geometries)
    rings, below = _level(below)
    vertices, below = _level(below)
    xy = np.stack([below.field(k).to_numpy(zero_copy_only=False).astype("<f8") for k in (0, 1)], axis=1)

    part_of_ring = np.repeat(np.arange(len(rings) - 1), np.diff(rings))
    geometry_of_part = np.repeat(np.arange(len(parts) - 1), np.diff(parts))
    ring_of_vertex = np.repeat(np.arange(len(vertices) - 1), np.diff(vertices))
    # A place is the length of all headers and vertices before it.
    geometry_at = np.arange(len(parts)) * geometry_header + parts * part_header + rings[parts] * ring_header + vertices[rings[parts]] * 16
    part_at = (geometry_of_part + 1) * geometry_header + np.arange(len(rings) - 1) * part_header + rings[:-1] * ring_header + vertices[rings[:-1]] * 16
    part_of = part_of_ring
    ring_at = (
        (geometry_of_part[part_of] + 1) * geometry_header + (part_of + 1) * part_header + np.arange(len(vertices) - 1) * ring_header + vertices[:-1] * 16
    )
    vertex_at = ring_at[ring_of_vertex] + ring_header + (np.arange(len(xy)) - vertices[ring_of_vertex]) * 16

    out = np.zeros(int(geometry_at[-1]), np.uint8)
    out[geometry_at[:-1]] = 1  # little-endian
    out[geometry_at[:-1] + 1] = number
    if part_header:
        _put(out, geometry_at[:-1] + 5, np.diff(parts).astype("<u4"))
        out[part_at] = 1
        out[part_at + 1] = part_number
        # Lines have one ring per part, whose vertices the part counts itself.
        _put(out, part_at + 5, (np.diff(rings) if ring_header else vertices[rings[1:]] - vertices[rings[:-1]]).astype("<u4"))
    if ring_header:
        _put(out, ring_at, np.diff(vertices).astype("<u4"))
    _put(out, vertex_at, xy)
    return out, geometry_at


def encode(geometries: pa.Array, kinds: pa.Array) -> pa.Array:
    """Binary geometries of an array; NULL where the geometry or its kind is."""
    kinds = kinds.to_numpy(zero_copy_only=False)
    given = ~geometries.is_null().to_numpy(zero_copy_only=False)
    pieces, rows = [], []
    for kind in FORMATS:
        at = np.flatnonzero(given & (kinds == kind))
        if len(at):
            data, ends = _encode(geometries.take(pa.array(at)), kind)
            buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
            pieces.append(pa.Array.from_buffers(pa.large_binary(), len(at), buffers))
            rows.append(at)
    if not pieces:
        return pa.nulls(len(geometries), pa.binary())
    place = np.full(len(geometries), -1)
    place[np.concatenate(rows)] = np.arange(sum(map(len, rows)))
    return pa.concat_arrays(pieces).take(pa.array(place, mask=place < 0)).cast(pa.binary())


def to_wkb(geom: Column, kind: Column) -> Column:
    """A layer geometry as two-dimensional, little-endian binary without a coordinate system.

    The layer's kind decides the type: 'point' gives Point, 'linestring'
    MultiLineString and 'multipolygon' MultiPolygon, also for a single part.
    """

    @arrow_udf("binary")
    def run(geometries: pa.Array, kinds: pa.Array) -> pa.Array:
        return encode(geometries, kinds)

    return run(geom, kind)
