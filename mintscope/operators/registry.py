"""Art registries: project numbering, names and artists from the call log.

A registry contract numbers projects in the order they were added; renames
and artist changes arrive as later calls. The catalog jobs replay that log
call by call (stale names can survive, and one registry
has its own artist rule), and ``strict_catalog`` gives each project exactly
its own latest values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintscope.operators.changelog import latest_values

# Registry contract names in the collection list, and the number each
# registry gives its first project.
FIRST_PROJECT_ID = {"Registry A": 3, "Registry B": 0}

BLOCK_RANGE = 100_000

ADD_PROJECT = "addProject"
RENAME_PROJECT = "updateProjectName"
SET_ARTIST = "updateProjectArtistName"


def registry_contracts(collections: DataFrame, names=tuple(FIRST_PROJECT_ID)) -> DataFrame:
    """Registry contracts and their platform (the registry's collection name)."""
    return (collections.where(F.col("name").isin(*names))
            .select(F.col("contract_address"), F.col("name").alias("platform")))


def registry_calls(decoded_calls: DataFrame, registries: DataFrame, method: str) -> DataFrame:
    """Calls of ``method`` on registry contracts, tagged with their platform."""
    return (decoded_calls.where(F.col("method") == method)
            .join(registries, "contract_address"))


def _first_id(first_ids: dict[str, int]) -> Column:
    expr = None
    for platform, first in first_ids.items():
        cond = F.col("platform") == platform
        expr = F.when(cond, F.lit(first)) if expr is None else expr.when(cond, F.lit(first))
    return expr.otherwise(F.lit(0))


def project_names(assigned: DataFrame, renames: DataFrame) -> DataFrame:
    """Project names derived by replaying the rename log.

    Original names of projects never successfully renamed (one NULL project
    id among the renames removes them all, as ``NOT IN`` does), plus every
    successful rename made in a block that is some project's latest rename
    block. Distinct rows; a renamed id appears even without a creation row.
    """
    ok = renames.where(F.col("success"))
    renamed = ok.where(F.col("project_id").isNotNull()).select("platform", "project_id").distinct()
    null_ids = ok.where(F.col("project_id").isNull()).select("platform").distinct()
    originals = (assigned.join(renamed, ["platform", "project_id"], "left_anti")
                 .join(null_ids, "platform", "left_anti")
                 .select("platform", "project_id", F.col("name").alias("project_name")))
    latest = (latest_values(ok, ["platform", "project_id"], "block_number", "block",
                            scope=["platform"], repeat=False)
              .select("platform", "project_id", F.col("text_arg").alias("project_name")))
    return originals.unionByName(latest).distinct()


def artists_latest_block(updates: DataFrame) -> DataFrame:
    """Artist rule of registry A: per project, every successful artist update
    in that project's latest successful update block."""
    ok = updates.where(F.col("success") & F.col("project_id").isNotNull())
    return (latest_values(ok, ["platform", "project_id"], "block_number", "ties")
            .select("platform", "project_id", F.col("text_arg").alias("artist_name")))


def artists_any_latest_block(updates: DataFrame) -> DataFrame:
    """Artist rule of registry B: latest blocks are taken over all updates,
    failed ones included, and a successful update in such a block yields one
    row for each project whose latest block it is, under its own project id.

    The projects sharing a latest block are counted per block and the update
    repeated that many times, which gives the same rows as matching on the
    block alone without pairing every update with every project.
    """
    ok = updates.where(F.col("success"))
    return (latest_values(ok, ["platform", "project_id"], "block_number", "block",
                          scope=["platform"], maxima_from=updates)
            .select("platform", "project_id", F.col("text_arg").alias("artist_name")))


def catalog(names: DataFrame, artists: DataFrame) -> DataFrame:
    """Names joined to artists by project; artist ``''`` when none."""
    return (names.join(artists, ["platform", "project_id"], "left")
            .select("platform", "project_id", "project_name",
                    F.coalesce(F.col("artist_name"), F.lit("")).alias("artist_name")))


def _latest_text(calls: DataFrame, alias: str) -> DataFrame:
    ok = (calls.where(F.col("success") & F.col("project_id").isNotNull())
          .select("platform", "project_id", "block_number", "tx_hash", "trace_address", "text_arg"))
    last = latest_values(ok, ["platform", "project_id"], ["block_number", "tx_hash", "trace_address"])
    return last.select("platform", "project_id", F.col("text_arg").alias(alias))


def strict_catalog(assigned: DataFrame, renames: DataFrame, artist_updates: DataFrame) -> DataFrame:
    """One row per (platform, project): its own latest successful rename (by
    block, then largest hash), else its creation name, else NULL; its latest
    successful artist update, else ``''``."""
    projects = (assigned.select("platform", "project_id")
                .unionByName(renames.where(F.col("success") & F.col("project_id").isNotNull())
                             .select("platform", "project_id"))
                .distinct())
    created = assigned.select("platform", "project_id", F.col("name").alias("_created"))
    out = (projects.join(created, ["platform", "project_id"], "left")
           .join(_latest_text(renames, "_renamed"), ["platform", "project_id"], "left")
           .join(_latest_text(artist_updates, "_artist"), ["platform", "project_id"], "left"))
    return out.select("platform", "project_id",
                      F.coalesce("_renamed", "_created").alias("project_name"),
                      F.coalesce(F.col("_artist"), F.lit("")).alias("artist_name"))
