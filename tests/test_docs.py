"""Tests that every CLI command and public query is documented."""

import importlib
import inspect
import pkgutil
from pathlib import Path

from pyspark.sql import DataFrame

from skyledger import cli, queries

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text()
    assert [name for name in cli.COMMANDS if f"`{name}`" not in readme] == []


def test_docs_list_every_query_with_its_docstring():
    query_docs = (ROOT / "docs/queries.md").read_text()
    for module_info in pkgutil.iter_modules(queries.__path__, "skyledger.queries."):
        for name, query in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if (
                query.__module__ == module_info.name
                and query.__annotations__["return"] is DataFrame
                and name[0] != "_"
            ):
                assert f"| `{name}` | {query.__doc__} |" in query_docs
