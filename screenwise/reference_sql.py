"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` file sits beside the module that implements the job and
runs over the input tables registered as views under their table names.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every ``.sql`` file in the package."""
    out: dict[str, str] = {}
    for folder, _dirs, files in os.walk(_ROOT):
        for name in sorted(files):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
