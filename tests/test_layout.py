"""The library and its tests stand on their own."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
        elif isinstance(node, ast.Call) and getattr(node.func, "attr", "") == "import_module" and node.args:
            arg = node.args[0]
            if isinstance(arg, ast.Constant) and isinstance(arg.value, str):
                names.add(arg.value)
    return names


def test_no_python_udfs_in_tender_jobs():
    for path in (p for p in (ROOT / "tenderlens").rglob("*.py") if "llm" not in p.parts):
        text = path.read_text(encoding="utf-8")
        assert "pandas_udf" not in text and "F.udf(" not in text and "@udf" not in text, path
