"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a plain query over the landing tables registered
as views under their own names.  A file whose first line is
``-- uses: a, b`` refers to the results of ``a.sql`` and ``b.sql`` by name;
``load`` inlines them as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    deps = [d.strip() for d in first[len("-- uses:"):].split(",") if d.strip()]
    ctes = ",\n".join(f"{d} as (\n{load(d)}\n)" for d in deps)
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    if body[:5].lower() == "with ":
        return f"with {ctes},\n{body[5:]}"
    return f"with {ctes}\n{body}"
