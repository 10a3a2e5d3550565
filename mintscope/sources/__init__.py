"""Input tables: declared schemas, readers, validation and publishing."""

from mintscope.sources.tables import SCHEMAS, Tables, read_table
from mintscope.sources.catalog import (maintained_table, publish, publish_view, read_days, replace_since, shared_table,
                                       snapshot, superseded)

__all__ = ["SCHEMAS", "Tables", "read_table", "maintained_table", "publish", "publish_view", "read_days",
           "replace_since", "shared_table", "snapshot", "superseded"]
