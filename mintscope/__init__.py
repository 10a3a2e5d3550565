"""mintscope: NFT market analytics as Spark DataFrame jobs.

The package turns raw chain tables (transactions, call traces, decoded
contract calls and event logs) into priced trades, wash-trading flags,
wallet funding links, per-item prices of liquidity-pool swaps, art-registry
project catalogs, attestation grids and daily market reports.

Layout:

* ``sources``   -- table schemas, loading with validation, publishing results
* ``functions`` -- column expressions shared by the jobs (hex text, exact
  integer arithmetic on wei and token ids, calldata decoding, time windows)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``plans``     -- end-to-end jobs that read a folder of tables
* ``streaming`` -- Structured Streaming ingestion and running aggregates
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
