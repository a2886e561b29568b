"""Reference SQL (DuckDB dialect) that states what a batch job returns.

``parsed_lines.sql`` re-states the feed parsing rules as one WITH-block
(views ``parsed``, ``posts``, ``words``, ``tags``, ``toks``); every other
file is named after the job whose result it computes and continues that
block.  The tests run these statements with DuckDB over the same Parquet
tables and compare the rows with the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
PARSE_BLOCK = "parsed_lines"


def available() -> list[str]:
    names = [f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql")]
    return sorted(n for n in names if n != PARSE_BLOCK)


def statement(name: str) -> str:
    """The complete statement for ``name``: the parse block, then its body."""
    with open(os.path.join(SQL_DIR, f"{PARSE_BLOCK}.sql"), encoding="utf-8") as f:
        block = f.read()
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        body = f.read()
    return block.rstrip() + "\n" + body
