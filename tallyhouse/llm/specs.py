"""Independent DuckDB reference implementations of the corpus queries expressible in SQL."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

PAGE_ARCHIVE_SQL = (_SQL_DIR / "page_archive.sql").read_text(encoding="utf-8")
QUALITY_VERDICTS_SQL = (_SQL_DIR / "quality_verdicts.sql").read_text(encoding="utf-8")
