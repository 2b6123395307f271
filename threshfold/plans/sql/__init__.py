"""Plain single-node SQL, in DuckDB's dialect, that states what a query returns. The tests compare the two."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def read_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """The statements in ``folder`` by file name. ``{{name}}`` stands for the text of ``shared/name.sql``."""
    return {path.stem: _expand_includes(path) for path in sorted(folder.glob("*.sql"))}


def _expand_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: _expand_includes(_SQL_DIR / "shared" / f"{match[1]}.sql"),
        text,
    )
