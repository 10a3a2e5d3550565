"""Structured Streaming jobs over the arriving trade feed."""

from mintscope.streaming.ingest import ingest_trades, trade_ingest
from mintscope.streaming.volume import platform_volume, streaming_platform_volume

__all__ = ["ingest_trades", "trade_ingest", "platform_volume", "streaming_platform_volume"]
