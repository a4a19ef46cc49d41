"""Column expressions: parsing landed text and snapshot cells, and feature formulas.

Each function takes and returns a ``Column`` so it composes inside a single
``select`` and stays inside whole-stage code generation.
"""

from channelscope.functions.cells import (
    boolean_cell,
    digits_to_long,
    finite_double_cell,
    integer_cell,
    iso_duration_seconds,
    iso_published_at,
    per_thousand,
    snapshot_timestamp,
    tags_count,
    tags_text_to_array,
    tags_to_text,
    title_length,
    weekday_name,
    whole_number_cell,
)

__all__ = [
    "boolean_cell",
    "digits_to_long",
    "finite_double_cell",
    "integer_cell",
    "iso_duration_seconds",
    "iso_published_at",
    "per_thousand",
    "snapshot_timestamp",
    "tags_count",
    "tags_text_to_array",
    "tags_to_text",
    "title_length",
    "weekday_name",
    "whole_number_cell",
]
