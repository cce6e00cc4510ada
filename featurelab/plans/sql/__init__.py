"""Reference SQL of the queries, for checking them with an independent engine.

Each ``.sql`` file states in plain SQL (DuckDB dialect, over views named like
the tables) what one query returns. ``{{other}}`` includes another file's
query as a subquery, so derived queries build on the same definition, and
``{{=STOP_WORDS}}`` stands for the stop-word list as a SQL list literal.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _stop_words_literal() -> str:
    from featurelab.functions.text import ENGLISH_STOP_WORDS

    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    text = text.replace("{{=STOP_WORDS}}", _stop_words_literal())
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", text)


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
