"""Finds the library's jobs, and the plain SQL that defines the result of most of them."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache, wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import tuned

Job = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Make ``function(spark, data_dir, ...)`` an entry point: the command line offers it, and it runs tuned."""

    @wraps(function)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with tuned(spark):
            return function(spark, *args, **kwargs)

    _job_registry[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every entry point by name."""
    for package in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


@cache
def _find_reference_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def has_reference_sql(name: str) -> bool:
    """Whether a ``.sql`` file states the result of the job ``name``."""
    return name in _find_reference_sql_files()


def build_reference_sql(name: str) -> str:
    """One DuckDB query over the input tables that states what the job ``name`` returns.

    The definitions are written for reading, with none of the rewrites that make the jobs scale. A file
    names the definitions that it builds on in a ``-- uses:`` line; they become common table expressions.
    """
    texts: dict[str, str] = {}

    def add(part: str) -> None:
        text = _find_reference_sql_files()[part].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                add(used)
        texts.setdefault(part, text)

    add(name)
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in texts.items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
