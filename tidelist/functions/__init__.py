"""Column expressions and aggregate shorthands used by every operator."""

from tidelist.functions.aggregates import (
    count_distinct_with_null,
    count_where,
    first_by,
    first_non_null_by,
    sum_or_null,
    sum_skip_null,
)
from tidelist.functions.constants import (
    GROUP_RULES,
    HABITAT_FLAGS,
    LABEL_LANGUAGES,
    LINEAGE,
    LSID_PREFIX,
    THREATENED_CATEGORIES,
)
from tidelist.functions.expressions import (
    blank_to_null,
    first_digit_run,
    flag_to_bool,
    group_label,
    parse_integer,
    plain_name,
    strip_first,
    taxon_id_from_lsid,
    truncate_to_int,
    utc_day,
)

__all__ = [
    "GROUP_RULES",
    "HABITAT_FLAGS",
    "LABEL_LANGUAGES",
    "LINEAGE",
    "LSID_PREFIX",
    "THREATENED_CATEGORIES",
    "blank_to_null",
    "count_distinct_with_null",
    "count_where",
    "first_by",
    "first_digit_run",
    "first_non_null_by",
    "flag_to_bool",
    "group_label",
    "parse_integer",
    "plain_name",
    "strip_first",
    "sum_or_null",
    "sum_skip_null",
    "taxon_id_from_lsid",
    "truncate_to_int",
    "utc_day",
]
