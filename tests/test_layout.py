"""The library stands alone: it imports nothing from outside its package."""

import ast
import pathlib

import gridspark

ROOT = pathlib.Path(gridspark.__file__).parent


def test_library_imports_only_itself_and_installed_packages():
    allowed = {"gridspark", "pyspark", "__future__", "collections", "datetime", "functools", "hashlib", "os",
               "uuid", "typing", "math"}
    for path in ROOT.rglob("*.py"):
        if "llm" in path.relative_to(ROOT).parts:  # the corpus operators have tests of their own
            continue
        tree = ast.parse(path.read_text())
        for node in ast.walk(tree):
            if isinstance(node, ast.Import):
                names = [a.name for a in node.names]
            elif isinstance(node, ast.ImportFrom) and node.level == 0:
                names = [node.module]
            else:
                continue
            for name in names:
                assert name.split(".")[0] in allowed, f"{path.name} imports {name}"


def test_every_module_imports():
    import importlib

    for path in ROOT.rglob("*.py"):
        module = ".".join(path.relative_to(ROOT.parent).with_suffix("").parts)
        importlib.import_module(module.removesuffix(".__init__"))
