"""Reference SQL for the listing queries, used to test them against another engine.

Each ``<query>.sql`` file in this folder states what one query returns over
the tables registered under their own names.  A first line
``-- uses: a b`` names shared fragments (``a.sql``, ``b.sql``) that are put
in front of it; fragments define common table expressions only.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)
FRAGMENTS = frozenset({
    "listing_flags", "coded_listings", "all_donors", "training_donors", "donor_search", "repair_cells",
    "repaired_listings",
    "baseline_prediction", "cell_corrections_accepted", "registry_match",
})


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def assemble(name: str) -> str:
    """The full SQL text of one query, its fragments first."""
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    parts = first[len("-- uses:"):].split() if first.startswith("-- uses:") else []
    return "".join(_read(p) for p in parts) + body


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    names = sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))
    return {n: assemble(n) for n in names if n not in FRAGMENTS}
