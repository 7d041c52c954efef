"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    md5,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    zip_with,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


def null_to_empty(text: str) -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return coalesce(col(text).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(f"[^{_WHITESPACE_CHARS}]")


def content_hash(text: Column) -> Column:
    """Return the 16-byte MD5 digest of the text, for use as a join key."""
    return unhex(md5(text))


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into host (lowercased), path and query (including `?`). All are empty if there is no `://`."""
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would evaluate it per element."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    bounds = bind_once(
        spans,
        lambda all_spans: span(
            sort_array(all_spans["start"]), sort_array(all_spans["end"])
        ),
    )
    return bind_once(
        bounds,
        lambda sorted_bounds: merge_sorted_bounds(
            sorted_bounds["start"], sorted_bounds["end"]
        ),
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of the spans in an array."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
