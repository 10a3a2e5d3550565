"""Art-registry catalogs: each project's current name and artist.

Registry contracts are found in the collection list by name ('Registry A',
'Registry B'); their decoded calls are the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.operators import registry as reg
from mintscope.session import use_utc
from mintscope.sources import Tables, snapshot

# Which artist rule each registry's catalog replays.
ARTIST_RULES = {"Registry A": reg.artists_latest_block, "Registry B": reg.artists_any_latest_block}


def registry_logs(t: Tables) -> dict[str, DataFrame]:
    """The registries' creation, rename and artist calls, tagged by platform.

    The call log is read from the decoded calls once and kept as a snapshot:
    it is small (calls on a few registry contracts), while the catalogs read
    it from a dozen branches.
    """
    regs = reg.registry_contracts(t.nft_collections)
    methods = (reg.ADD_PROJECT, reg.RENAME_PROJECT, reg.SET_ARTIST)
    calls = t.decoded_calls.where(F.col("method").isin(*methods)).select(
        "contract_address", "method", "block_number", "trace_address", "tx_hash", "success",
        "project_id", "text_arg")
    log = snapshot(calls.join(regs, "contract_address"))
    return {
        "adds": log.where(F.col("method") == reg.ADD_PROJECT),
        "renames": log.where(F.col("method") == reg.RENAME_PROJECT),
        "artists": log.where(F.col("method") == reg.SET_ARTIST),
    }


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)
