"""Reference SQL of the jobs, in DuckDB's dialect over the chain tables
registered as views under their own names.

Each ``{query}.sql`` file states one job's result in the most literal form
(OR joins, NOT IN, dense products), so that comparing it with the DataFrame
job checks the rewrites the job makes for scale. Shared pieces live in
``{name}.sqlpart`` files and are pulled in with ``{{name}}``; a few jobs are
variants of another statement with a literal swapped (``VARIANTS``).
Parameters take the jobs' default values.
"""

from __future__ import annotations

import re
from importlib import resources

# Start of the 30-day audit window for the default as_of (2022-08-01).
WINDOW = "block_time >= TIMESTAMPTZ '2022-07-02 00:00:00+00'"

# name -> (statement it varies, [(text, replacement), ...])
VARIANTS = {
    "wash_trades_quartz": ("wash_trades_lumen", [("'lumen' /*venue*/", "'quartz' /*venue*/")]),
    "wash_trades_blocklisted": ("wash_trades_lumen", []),
    "wash_trades_replay": ("wash_trades_lumen", [
        (WINDOW, WINDOW + " AND block_time < TIMESTAMPTZ '2022-08-02 00:00:00+00'")]),
    "market_trades_strict": ("market_trades_with_id", [("{{replayed_catalog}}", "{{strict_catalog}}")]),
}

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _sources() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name
        if name.endswith(".sql") or name.endswith(".sqlpart"):
            out[name.rsplit(".", 1)[0]] = entry.read_text()
    return out


def _expand(text: str, sources: dict[str, str], depth: int = 0) -> str:
    if depth > 20:
        raise ValueError("reference SQL includes nest too deeply")
    return _PLACEHOLDER.sub(lambda m: _expand(sources[m.group(1)], sources, depth + 1), text)


def _variant(base: str, swaps, sources: dict[str, str]) -> str:
    text = sources[base]
    for old, new in swaps:
        text = text.replace(old, new)
    text = _expand(text, sources)
    for old, new in swaps:
        text = text.replace(old, new)
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every job with a reference statement."""
    sources = _sources()
    variants = {name: _variant(base, swaps, sources) for name, (base, swaps) in VARIANTS.items()}
    sources.update(variants)
    files = {e.name[:-4] for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")}
    out = {name: _expand(sources[name], sources) for name in sorted(files)}
    out.update(variants)
    out.pop("market_trades_with_id", None)
    return dict(sorted(out.items()))
