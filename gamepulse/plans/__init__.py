"""Jobs: each reads the stored tables of one folder and composes operators into a result.

``reference/`` holds, for most jobs, a DuckDB query over the same tables
(registered as views named ``devices``, ``game_events`` and
``dashboard_countries``) that states what the job returns; the tests compare
each job with it. A file may include another one's query as a subquery by
writing ``{{name}}``.
"""

from importlib import resources
import re

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_names() -> list[str]:
    folder = resources.files("gamepulse.plans").joinpath("reference")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, with includes expanded."""
    text = resources.files("gamepulse.plans").joinpath("reference", f"{name}.sql").read_text(encoding="utf-8")
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: f"({reference_sql(m.group(1))})", text)
