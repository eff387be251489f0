"""Column expressions shared by the batch and streaming jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation with no Python per row.
"""

from feedlane.functions.bands import age_group, age_group_or_over_50
from feedlane.functions.keys import sample_bucket, unified_key
from feedlane.functions.text import (
    PLACEHOLDERS,
    follower_count_number,
    full_name,
    is_placeholder,
    null_placeholder,
    null_placeholders,
    replace_all,
    save_path,
    saturate_int,
)
from feedlane.functions.times import (
    STRICT_TIME_FORMAT,
    lenient_time,
    strict_time,
    time_text_form,
)

__all__ = [
    "PLACEHOLDERS",
    "STRICT_TIME_FORMAT",
    "age_group",
    "age_group_or_over_50",
    "follower_count_number",
    "full_name",
    "is_placeholder",
    "lenient_time",
    "null_placeholder",
    "null_placeholders",
    "replace_all",
    "sample_bucket",
    "save_path",
    "saturate_int",
    "strict_time",
    "time_text_form",
    "unified_key",
]
