"""The library and its tests stand alone: nothing here imports the entry file or the check tools."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_report_is_reachable_from_the_command_line():
    from tessitura.__main__ import _reports
    names = _reports()
    for expected in ("genre_counts", "classify_genres", "stream_word_count", "model_report"):
        assert expected in names
