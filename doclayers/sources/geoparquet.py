"""Geometry layers as GeoParquet, which map software opens directly.

Every layer is a dataset of its own with its own columns, so Spark's writer, which
knows one schema per write, can't write all of them in one pass. Here each task
writes the files of the layers it holds rows of.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from doclayers.functions.wkb import GEOMETRY_TYPES

OWN = ("gid1", "_id", "designation", "geom")


def _axis(name: str, short: str, direction: str, unit: str) -> dict:
    return {"name": name, "abbreviation": short, "direction": direction, "unit": unit}


def _parameter(name: str, value: float, unit: str, code: int) -> dict:
    return {"name": name, "value": value, "unit": unit, "id": {"authority": "EPSG", "code": code}}


#: Coordinate systems by EPSG code, as PROJJSON.
CRS = {
    2154: {
        "type": "ProjectedCRS",
        "name": "RGF93 v1 / Lambert-93",
        "base_crs": {
            "name": "RGF93 v1",
            "datum": {
                "type": "GeodeticReferenceFrame",
                "name": "Reseau Geodesique Francais 1993 v1",
                "ellipsoid": {"name": "GRS 1980", "semi_major_axis": 6378137, "inverse_flattening": 298.257222101},
            },
            "coordinate_system": {
                "subtype": "ellipsoidal",
                "axis": [_axis("Geodetic latitude", "Lat", "north", "degree"), _axis("Geodetic longitude", "Lon", "east", "degree")],
            },
            "id": {"authority": "EPSG", "code": 4171},
        },
        "conversion": {
            "name": "Lambert-93",
            "method": {"name": "Lambert Conic Conformal (2SP)", "id": {"authority": "EPSG", "code": 9802}},
            "parameters": [
                _parameter("Latitude of false origin", 46.5, "degree", 8821),
                _parameter("Longitude of false origin", 3, "degree", 8822),
                _parameter("Latitude of 1st standard parallel", 49, "degree", 8823),
                _parameter("Latitude of 2nd standard parallel", 44, "degree", 8824),
                _parameter("Easting at false origin", 700000, "metre", 8826),
                _parameter("Northing at false origin", 6600000, "metre", 8827),
            ],
        },
        "coordinate_system": {"subtype": "Cartesian", "axis": [_axis("Easting", "X", "east", "metre"), _axis("Northing", "Y", "north", "metre")]},
        "id": {"authority": "EPSG", "code": 2154},
    }
}


def layer_schema(view_name: str, attributes: list[str], srid: int) -> pa.Schema:
    """Columns of a layer, with its geometry type and coordinate system in the metadata that map software reads."""
    column = {"encoding": "WKB", "geometry_types": [GEOMETRY_TYPES[view_name[-1]]], "crs": CRS.get(srid)}
    geo = {"version": "1.1.0", "primary_column": "geom", "columns": {"geom": column}}
    fields = [("gid1", pa.int64()), ("_id", pa.string()), ("designation", pa.string()), *((a, pa.string()) for a in attributes), ("geom", pa.binary())]
    return pa.schema(fields, metadata={"geo": json.dumps(geo), "srid": str(srid)})


def _runs(batches) -> Iterator[tuple[tuple[str, str], pa.RecordBatch]]:
    """Slices of equal ``(tenant, view_name)``."""
    for batch in batches:
        names = list(zip(batch.column("tenant").to_pylist(), batch.column("view_name").to_pylist()))
        start = 0
        for end in range(1, len(names) + 1):
            if end == len(names) or names[end] != names[start]:
                yield names[start], batch.slice(start, end - start)
                start = end


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w[\w+.-]+:", uri):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def write_layers(layers: DataFrame, attributes: dict[tuple[str, str], list[str]], root: str, srid: int) -> DataFrame:
    """Writes ``root/tenant=.../view_name=.../`` for every layer with rows.

    ``layers`` has tenant, view_name, gid1, _id, designation, geom (binary) and the
    map ``attributes``; the argument of that name lists the columns of each layer.
    A file appears under its name once it is complete, and a task that runs again
    writes the same files. Returns ``(tenant, view_name, file, rows)``, which has to
    be read for the files to be written.
    """

    def run(batches):
        system, folder = _place(root)
        writer = now = place = partial = None
        rows = 0

        def finish() -> pa.RecordBatch:
            writer.close()
            system.move(partial, place)
            return pa.RecordBatch.from_pydict({"tenant": [now[0]], "view_name": [now[1]], "file": [place], "rows": [rows]})

        for name, batch in _runs(batches):
            own = attributes.get(name, [])
            schema = layer_schema(name[1], own, srid)
            if name != now:
                if writer:
                    yield finish()
                now, rows = name, 0
                home = f"{folder}/tenant={quote(name[0], safe=' ')}/view_name={quote(name[1], safe=' ')}"
                system.create_dir(home, recursive=True)
                place, partial = f"{home}/rows-from-{batch.column('gid1')[0]}.parquet", f"{home}/_{uuid.uuid4().hex}.partial"
                writer = pq.ParquetWriter(partial, schema, filesystem=system)
            values = [pc.map_lookup(batch.column("attributes"), a, "first") for a in own]
            columns = [batch.column(c) for c in OWN[:3]] + values + [batch.column("geom")]
            writer.write_batch(pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema))
            rows += batch.num_rows
        if writer:
            yield finish()

    keys = ["tenant", "view_name", "gid1"]
    n = int(layers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = layers.select(*keys, "_id", "designation", "geom", "attributes").repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "tenant string, view_name string, file string, rows long")
