"""Column expressions that read `key-value` naming entities from file paths.

A file name is split at `_`. A piece `key-value` gives the entity `key` the text after its first
`-`, up to the first `.`. Only the file name counts; folder names never do. The first piece with a
key wins. The suffix is the last piece up to its first `.`, and the extension is the file name from
its first `.`. All of it is plain string work that stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities read from file names, in the order the catalog lists them.
ENTITY_KEYS = ("sub", "ses", "task", "run", "space", "res", "desc", "atlas", "seg", "stat")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """Text after the last `/`."""
    return F.substring_index(_col(path), "/", -1)


def entity(name: str | Column, key: str) -> Column:
    """Value of entity ``key`` in file name ``name``; NULL when no piece carries it.

    Plain string functions rather than regular expressions: when a selection on entities is pushed
    onto a large table joined by path, it is evaluated once per row, and ``instr``/``substring``
    cost a fraction of a regular-expression match.
    """
    marked = F.concat(F.lit("_"), _col(name))
    start = F.instr(marked, f"_{key}-")
    rest = F.substring(marked, start + len(key) + 2, 1 << 20)
    return F.when(start > 0, F.substring_index(F.substring_index(rest, "_", 1), ".", 1))


def suffix(name: str | Column) -> Column:
    """The last `_` piece of the file name, up to its first `.`."""
    return F.substring_index(F.substring_index(_col(name), "_", -1), ".", 1)


def extension(name: str | Column) -> Column:
    """The file name from its first `.`; NULL when it has none."""
    name = _col(name)
    dot = F.instr(name, ".")
    return F.when(dot > 0, F.substring(name, dot, 1 << 20))


def integer_run(run: str | Column) -> Column:
    """The run entity as an integer when it is all digits, else NULL."""
    run = _col(run)
    all_digits = (F.length(run) > 0) & (F.translate(run, "0123456789", "") == "")
    return F.when(all_digits, run.try_cast("int"))


def declared_entity(name: str | Column, pattern: str, kind: str = "text") -> Column:
    """What the first group of ``pattern`` matches in file name ``name``; NULL where the pattern is not found.

    The pattern must begin at the start of the name or directly after a `_`; its first match counts. With the kind `int`,
    leading zeros are dropped.
    """
    name = _col(name)
    whole = f"(?:^|_)(?:{pattern})"
    value = F.regexp_extract(name, whole, 1)
    value = F.regexp_replace(value, "^0+(?=[0-9])", "") if kind == "int" else value
    return F.when(name.rlike(whole), value)


def entity_columns(path: str | Column = "path") -> list[Column]:
    """All catalog entity columns for a path column, named as in the catalog."""
    name = file_name(path)
    cols = [entity(name, key).alias(key) for key in ENTITY_KEYS]
    cols.append(integer_run(entity(name, "run")).alias("run_int"))
    cols.append(suffix(name).alias("suffix"))
    cols.append(extension(name).alias("extension"))
    return cols
