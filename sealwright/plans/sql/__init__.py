"""Reference SQL (DuckDB dialect) stating what the deterministic queries return, used by the tests.

Queries over user_order_encrypted that need the envelope parsed start with ``parsed_envelopes.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Files that continue the WITH clause of parsed_envelopes.sql.
_AFTER_PARSE = ("envelope_classes", "envelope_shapes", "envelope_fields", "shared_envelope_parts")


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``, with the envelope-parsing prefix where it needs one."""
    text = (_HERE / f"{name}.sql").read_text()
    if name in _AFTER_PARSE:
        prefix = (_HERE / "parsed_envelopes.sql").read_text()
        text = prefix + ("\n" if text.startswith(",") else "\n") + text
    return text
