"""JSON sidecars of images, atlases and the dataset, read into typed columns.

Bodies are parsed with Spark's JSON functions. One field, the atlas references, is a string in some
files and an array in others, so it is read as raw JSON text and turned into an array either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BOM_OR_BLANK = "^[\\x{FEFF}\\s]+"


def clean_body(body: str | Column = "body") -> Column:
    """Body text without a leading byte-order mark or white space."""
    body = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(body, _BOM_OR_BLANK, "")


def json_ok(body: Column) -> Column:
    """Whether the text is one well-formed JSON value and nothing else.

    Spark reads the first value of a text and ignores what follows it. So the body is put into an array with one more
    element: there are exactly two only if the body is one value.
    """
    whole = F.concat(F.lit("["), body, F.lit(",0]"))
    read = F.from_json(whole, "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(read) == 2, F.lit(False))


def number_field(body: Column, field: str) -> Column:
    """A numeric field, also when written as a numeric string; NULL when absent or not a number."""
    return F.get_json_object(body, f"$.{field}").try_cast("double")


def string_or_array(body: Column, field: str) -> Column:
    """A field that is a string or an array of strings, always as an array; NULL when absent."""
    raw = F.get_json_object(body, f"$.{field}")
    as_array = F.from_json(body, f"`{field}` array<string>")[field]
    return F.when(raw.isNotNull(), F.coalesce(as_array, F.array(raw)))


def parse_sidecars(docs: DataFrame) -> DataFrame:
    """One row per sidecar: repetition time, task, name, references, generating tools, status.

    A body that is not JSON gives status `bad_json` and NULL fields.
    """
    body = clean_body("body")
    ok = json_ok(body)
    generated = F.from_json(F.get_json_object(body, "$.GeneratedBy"), "array<struct<Name:string>>")
    fields = {
        "repetition_time": number_field(body, "RepetitionTime"),
        "task_name": F.get_json_object(body, "$.TaskName"),
        "name": F.get_json_object(body, "$.Name"),
        "references": string_or_array(body, "ReferencesAndLinks"),
        "generated_by": F.transform(generated, lambda g: g["Name"]),
    }
    return docs.select(
        "path", *[F.when(ok, c).alias(name) for name, c in fields.items()],
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_json")).alias("status"))


def sidecar_repetition_times(docs: DataFrame) -> DataFrame:
    """``(path, repetition_time)`` of every sidecar whose body parses."""
    body = clean_body("body")
    return docs.select("path", F.when(json_ok(body), number_field(body, "RepetitionTime")).alias("repetition_time"))
