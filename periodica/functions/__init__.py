"""Column expressions shared by the operators."""

from periodica.functions.keys import content_hash, prefixed_key
from periodica.functions.text import (
    ISSN_LIST_PATTERN,
    MISSING_TEXTS,
    VALID_QUARTILES,
    blank_as_empty,
    combine_ids,
    contains_any,
    is_issn_list,
    like_regex,
    lowered_terms,
    matches_any_like,
    missing,
    normalize_issn_list,
    split_list,
    strip,
    stripped_terms,
    yes_flag,
)

__all__ = [
    "ISSN_LIST_PATTERN",
    "MISSING_TEXTS",
    "VALID_QUARTILES",
    "blank_as_empty",
    "combine_ids",
    "contains_any",
    "content_hash",
    "is_issn_list",
    "like_regex",
    "lowered_terms",
    "matches_any_like",
    "missing",
    "normalize_issn_list",
    "prefixed_key",
    "split_list",
    "strip",
    "stripped_terms",
    "yes_flag",
]
