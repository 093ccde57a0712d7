"""Domain constants of the levee data model, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass

# Columns that describe how an object was located on its section rather than
# the object itself; layers and level-2 tables leave them out.
TECHNICAL_COLUMNS = (
    "author",
    "borne_debut_aval",
    "borne_debut_distance",
    "borne_fin_aval",
    "borne_fin_distance",
    "bornedebutid",
    "bornefinid",
    "editedgeocoordinate",
    "geometrymode",
    "latitudemax",
    "latitudemin",
    "longitudemax",
    "longitudemin",
    "prdebut",
    "prfin",
    "systemerepid",
    "valid",
)

# Columns a layer consumes itself instead of carrying them as attributes.
LAYER_OWN_COLUMNS = ("_id", "designation", "geometry", "positiondebut", "positionfin")

# Asset hierarchy: object -> section -> levee -> system.
SECTION_TABLE = "troncondigue"
LEVEE_TABLE = "digue"
SYSTEM_TABLE = "systemeendiguement"
MARKER_TABLE = "bornedigue"
SECTION_KEY = "linearid"
LEVEE_KEY = "digueid"
SYSTEM_KEY = "systemeendiguementid"


@dataclass(frozen=True)
class Settings:
    """Parameters of a refresh; the defaults describe the levee model."""

    class_prefix_length: int = 19
    srid: int = 2154
    max_inheritance_depth: int = 5
    schema_format: str = "digue_{tenant}_obj"
    technical_columns: tuple[str, ...] = TECHNICAL_COLUMNS

    def schema_name(self, tenant_col):
        from pyspark.sql import functions as F

        head, tail = self.schema_format.split("{tenant}")
        return F.concat(F.lit(head), tenant_col, F.lit(tail))


DEFAULT = Settings()
