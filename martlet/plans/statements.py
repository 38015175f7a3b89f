"""Independent SQL statements of what the jobs compute, for cross-checking.

Each ``sql/<name>.sql`` file states one job's result in plain SQL over the
input tables (as views named after them).  A file may embed another as a
subquery with ``{{other_name}}`` or ``{{other_name key=value}}``; inside a
file, ``[[key|default]]`` stands for a parameter.  The statements are written
for DuckDB and serve only to test the Spark jobs against a second engine.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent / "sql"
_EMBED = re.compile(r"\{\{(\w+)((?:\s+\w+=[^}]*?)*)\s*\}\}")
_PARAM = re.compile(r"\[\[(\w+)\|([^\]]*)\]\]")
_ARG = re.compile(r"(\w+)=(.*?)(?=\s+\w+=|$)")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str, **params: str) -> str:
    """SQL text of ``name`` with parameters filled and embedded statements expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    text = _PARAM.sub(lambda m: params.get(m.group(1), m.group(2)), text)

    def embed(m: re.Match) -> str:
        args = {k: v.strip() for k, v in _ARG.findall(m.group(2).strip())}
        return "(\n" + statement(m.group(1), **args) + "\n)"

    return _EMBED.sub(embed, text)
