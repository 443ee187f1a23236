"""String helpers for name normalization, landing file names and JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.columns import all_of, alias_columns

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, preserving accents."""
    return F.lower(F.trim(name))


def landing_name(city: Column | str, fetch_date: Column) -> Column:
    """Build the landing file name for a city and fetch date."""
    return F.concat(
        F.lower(city), F.lit("_"), fetch_date.cast("string"), F.lit(".json")
    )


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct; null unless it is exactly one JSON object matching ``fields_ddl``.

    ``from_json`` stops after the first value and returns partial results for malformed input. To detect
    both, the text is parsed as an array element between two sentinels that must both parse intact. The
    sentinels hold the text's own hash, so the text cannot forge them.
    """
    digest = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"objects":[{"_seal":"'),
        digest,
        F.lit('"},'),
        text,
        F.lit(',{"_seal":"'),
        digest,
        F.lit('"}]}'),
    )
    schema = f"objects array<struct<{fields_ddl}, _seal string>>, unreadable string"

    def extract_payload(parsed: Column) -> Column:
        sentinels_match = all_of(
            F.get(parsed.objects, index)["_seal"] == digest for index in (0, 2)
        )
        is_valid = (
            parsed.unreadable.isNull() & (F.size(parsed.objects) == 3) & sentinels_match
        )
        return F.when(is_valid, F.get(parsed.objects, 1).dropFields("_seal"))

    return F.get(
        F.transform(
            F.array(F.from_json(envelope, schema, STRICT_JSON_OPTIONS)), extract_payload
        ),
        0,
    )


def reading_count(document: Column) -> Column:
    """Return the length of a document's ``hourly.time`` array, or 0 if it has none."""
    times = F.from_json(document, "hourly struct<time array<string>>").hourly.time
    return F.coalesce(F.array_size(times), F.lit(0))


def with_json_fields(text: Column, fields: Mapping[str, Column]) -> Column:
    """Add or overwrite top-level ``fields`` in the JSON object ``text``, preserving all other fields.

    New fields are inserted before the closing brace, leaving the original content unchanged.
    The object is rebuilt only if it is empty or already contains one of the keys.
    """
    fields_json = F.to_json(
        F.struct(*alias_columns(fields)), {"ignoreNullFields": "false"}
    )
    keys = F.json_object_keys(text)
    can_splice = (F.size(keys) > 0) & ~F.arrays_overlap(keys, F.lit(list(fields)))

    spliced = F.concat(
        F.regexp_replace(text, r"\}\s*\z", ""), F.overlay(fields_json, F.lit(","), 1)
    )

    other_fields = F.map_filter(
        F.from_json(text, "map<string,variant>"), lambda key, _: ~key.isin(*fields)
    )
    entries = F.concat(
        F.map_entries(other_fields),
        F.map_entries(F.from_json(fields_json, "map<string,variant>")),
    )
    members = F.transform(
        entries,
        lambda entry: F.concat_ws(
            ":", F.to_json(entry.key.cast("variant")), F.to_json(entry.value)
        ),
    )
    rebuilt = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    # Variants cannot hold duplicate keys. Fall back to splicing, where the last occurrence takes precedence.
    return F.coalesce(F.when(~can_splice, rebuilt), spliced)
