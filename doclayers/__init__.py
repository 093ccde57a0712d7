"""doclayers: typed JSON documents of levee-inspection databases turned into
analysis-ready tables with Spark.

The library reads exported document revisions, a class model written as Ecore
XML and shared lookup tables, and produces, for many tenants at once:

* one all-text class table per model class, with inherited attributes;
* point, line and polygon layers with decoded codes and system-qualified
  designations;
* child and grandchild tables flattened from nested arrays of objects;
* the one-to-many relations between all of these.

Every function takes and returns DataFrames; nothing but names and schemas is
collected to the driver.
"""

from doclayers.config import Settings

__all__ = ["Settings"]
