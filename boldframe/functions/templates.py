"""Building file paths from entity values with declared path templates.

A template is a sequence of parts. A literal part is fixed text. An entity part writes a prefix and
the entity's value; it may be optional (left out when the value is missing), restrict the value to a
set of allowed values, and fall back to a default. Templates are declared as data, not parsed from
strings, and compile to one ``concat`` expression per template, so building millions of paths is a
projection inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """One piece of a template: fixed ``text``, or ``prefix`` + value of ``entity``."""

    text: str = ""
    entity: str | None = None
    optional: bool = False
    allowed: tuple[str, ...] = ()
    default: str | None = None


def lit(text: str) -> Part:
    return Part(text=text)


def ent(entity: str, prefix: str = "", optional: bool = False, allowed=(), default: str | None = None) -> Part:
    return Part(text=prefix, entity=entity, optional=optional, allowed=tuple(allowed), default=default)


@dataclass(frozen=True)
class Template:
    name: str
    parts: tuple[Part, ...] = field(default_factory=tuple)


def _value(part: Part) -> tuple[Column, Column]:
    """The part's text and whether it is acceptable (NULL-safe)."""
    raw = F.col(part.entity)
    if part.default is not None:
        raw = F.coalesce(raw, F.lit(part.default))
    ok = raw.isin(list(part.allowed)) if part.allowed else F.lit(True)
    ok = F.coalesce(ok, F.lit(False))
    if part.optional:
        # A missing optional value is fine and writes nothing; a present one must be allowed.
        return F.coalesce(F.concat(F.lit(part.text), raw), F.lit("")), raw.isNull() | ok
    return F.concat(F.lit(part.text), raw), raw.isNotNull() & ok


def build_path(template: Template) -> Column:
    """The path ``template`` builds from the entity columns; NULL when a required value is missing
    or a value is not allowed."""
    pieces, checks = [], []
    for part in template.parts:
        if part.entity is None:
            pieces.append(F.lit(part.text))
            continue
        text, ok = _value(part)
        pieces.append(text)
        checks.append(ok)
    valid = F.lit(True)
    for c in checks:
        valid = valid & c
    return F.when(valid, F.concat(*pieces))


def first_match(templates) -> tuple[Column, Column]:
    """Name and path of the first template that builds a path for the row."""
    name, path = F.lit(None).cast("string"), F.lit(None).cast("string")
    for template in reversed(list(templates)):
        built = build_path(template)
        name = F.when(built.isNotNull(), F.lit(template.name)).otherwise(name)
        path = F.coalesce(built, path)
    return name, path


def _subject_session_folder(datatype: str) -> tuple[Part, ...]:
    return (ent("sub", "sub-"), ent("ses", "/ses-", optional=True), lit(f"/{datatype}/"), ent("sub", "sub-"),
            ent("ses", "_ses-", optional=True))


# Derivative file names this study writes, relative to the derivative root.
DERIVATIVE_TEMPLATES = (
    Template("image", _subject_session_folder("func") + (
        ent("task", "_task-"), ent("run", "_run-", optional=True), ent("space", "_space-"),
        ent("res", "_res-", optional=True), ent("desc", "_desc-", optional=True),
        ent("suffix", "_", allowed=("bold",)), ent("extension", "", allowed=(".nii.gz", ".json"), default=".nii.gz"))),
    Template("parcel_table", _subject_session_folder("func") + (
        ent("task", "_task-"), ent("run", "_run-", optional=True), ent("space", "_space-", optional=True),
        ent("seg", "_seg-"), ent("stat", "_stat-", allowed=("mean",), default="mean"),
        ent("suffix", "_", allowed=("timeseries",)), ent("extension", "", allowed=(".tsv", ".json"), default=".tsv"))),
    Template("frame_table", _subject_session_folder("func") + (
        ent("task", "_task-"), ent("run", "_run-", optional=True), ent("desc", "_desc-", optional=True),
        ent("suffix", "_", allowed=("timeseries", "outliers")),
        ent("extension", "", allowed=(".tsv", ".json"), default=".tsv"))),
    Template("figure", _subject_session_folder("figures") + (
        ent("task", "_task-", optional=True), ent("run", "_run-", optional=True), ent("desc", "_desc-", optional=True),
        ent("suffix", "_"), ent("extension", "", allowed=(".svg", ".html"), default=".svg"))),
)
