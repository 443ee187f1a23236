"""Schema drift detection: the fields and types observed in landed JSON documents, by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.columns import prevent_inlining, first_matching_label
from obsflow.functions.text import parse_json_object
from obsflow.workspace import materialize

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_TYPE_FIRST_CHARS = {"string": "s", "object": "{", "array": "[", "boolean": "tf"}


def schema_drift(documents: DataFrame) -> DataFrame:
    """Return the count and ``share`` of documents with each ``field`` and ``json_type``, per ``fetch_date``.

    ``level`` is ``document`` for top-level fields, ``hourly`` for members of that object, or ``element`` for
    those members' array elements. Every well-formed JSON object is counted, even if otherwise unusable. For
    duplicate keys, the last value is used. ``first_seen`` is the earliest date with that field and type.
    """
    # Prefix every string with "s": once parsed as text, the string "1" and the number 1 would be indistinguishable.
    prefixed_body = F.regexp_replace("body", _JSON_STRING_PATTERN, '"s$1"')
    hourly_json = F.get(
        F.filter("members", lambda member: member["field"] == "hourly"), 0
    )["text"]
    parsed = (
        documents.where(parse_json_object("body", "city string").isNotNull())
        .select(
            "fetch_date",
            prevent_inlining(_extract_json_members(prefixed_body)).alias("members"),
        )
        .withColumn("hourly", prevent_inlining(_extract_json_members(hourly_json)))
    )

    def describe_field(level: str | None, field: Column, json_type: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            field.alias("field"),
            json_type.alias("json_type"),
        )

    def describe_elements(member: Column) -> Column:
        values = F.from_json(
            F.when(member["text"].startswith("["), member["text"]).otherwise("[]"),
            "array<string>",
        )
        element_types = F.array_distinct(F.transform(values, _infer_json_type))
        return F.transform(
            element_types,
            lambda json_type: describe_field("element", member["field"], json_type),
        )

    observed_fields = F.concat(
        F.array(
            describe_field(None, F.lit(""), F.lit(""))
        ),  # sentinel entry for the total document count
        F.transform(
            "members",
            lambda member: describe_field(
                "document", member["field"], _infer_json_type(member["text"])
            ),
        ),
        F.transform(
            "hourly",
            lambda member: describe_field(
                "hourly", member["field"], _infer_json_type(member["text"])
            ),
        ),
        F.flatten(F.transform("hourly", describe_elements)),
    )
    key_cols = ["level", "field", "json_type"]
    counts = materialize(
        parsed.select("fetch_date", F.inline(observed_fields))
        .groupBy("fetch_date", *key_cols)
        .count()
    )
    totals = counts.where("level IS NULL").select(
        "fetch_date", F.col("count").alias("total")
    )
    return (
        counts.where("level IS NOT NULL")
        .join(totals, "fetch_date")
        .select(
            "fetch_date",
            *key_cols,
            F.col("count").alias("documents"),
            (F.col("count") / F.col("total")).alias("share"),
            F.min("fetch_date").over(Window.partitionBy(*key_cols)).alias("first_seen"),
        )
    )


def _extract_json_members(text: Column) -> Column:
    """Parse a JSON object with "s"-prefixed strings into ``field``/``text`` structs; empty for non-objects."""

    def deduplicate_members(entries: Column) -> Column:
        reversed_keys = F.reverse(entries["key"])
        last_entries = F.filter(
            entries,
            lambda entry, index: F.array_position(reversed_keys, entry["key"])
            == F.size(entries) - index,
        )
        return F.transform(
            last_entries,
            lambda entry: F.struct(
                F.substr(entry["key"], F.lit(2)).alias("field"),
                entry["value"].alias("text"),
            ),
        )

    members = F.from_json(
        F.when(text.rlike(r"^\s*\{"), text).otherwise("{}"), "map<string,string>"
    )
    return F.transform(F.array(F.map_entries(members)), deduplicate_members)[0]


def _infer_json_type(text: Column) -> Column:
    type_conditions = {
        json_type: F.substring(text, 1, 1).isin(*chars)
        for json_type, chars in _JSON_TYPE_FIRST_CHARS.items()
    }
    return first_matching_label({"null": text.isNull(), **type_conditions}, "number")
