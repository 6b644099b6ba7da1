"""The library and its tests stand on their own."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_no_python_udfs_in_the_library():
    for f in (ROOT / "weighbridge").rglob("*.py"):
        text = f.read_text(encoding="utf-8")
        for marker in ("@udf", "F.udf(", "pandas_udf", ".rdd.", "localCheckpoint"):
            assert marker not in text, f"{f.relative_to(ROOT)} uses {marker}"
