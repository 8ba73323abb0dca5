"""Column expressions used throughout the build.

All return :class:`pyspark.sql.Column` values built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from mixlens.functions.dates import (
    days_between,
    quarter_label,
    utc_date,
    utc_year,
    year_at_least,
    year_quarter_label,
)
from mixlens.functions.labels import (
    alliance_flag,
    bucket,
    conversion_lag_bucket,
    label_missing,
    larger_lag,
    na_text,
    opp_status,
    rank_label,
    touch_lag_bucket,
)
from mixlens.functions.strict import (
    count_distinct_with_null,
    ratio,
    strict_sum,
    strict_sum_where,
)

__all__ = [
    "alliance_flag",
    "bucket",
    "conversion_lag_bucket",
    "count_distinct_with_null",
    "days_between",
    "label_missing",
    "larger_lag",
    "na_text",
    "opp_status",
    "quarter_label",
    "rank_label",
    "ratio",
    "strict_sum",
    "strict_sum_where",
    "touch_lag_bucket",
    "utc_date",
    "utc_year",
    "year_at_least",
    "year_quarter_label",
]
