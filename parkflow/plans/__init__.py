"""Jobs: each reads a folder of shop and CRM tables and returns its result DataFrame."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over tables registered as views."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
