"""Composable transformations for readings. Each takes a DataFrame first, so it works with ``DataFrame.transform``.

Per-home time series operators also accept a `Series`. Chain them on a single ``Series.of(df)`` so that
they share a shuffle and oversized homes are detected only once.
"""

from meterlab.operators.cleaning import (
    drop_faulty,
    drop_incomplete,
    fill_across_homes,
    fill_constants,
    fill_within_home,
    filter_consumption,
    filter_homes,
    filter_months,
    interpolate,
    is_faulty,
    mask_zero_runs,
    meter_delta,
    missing_homes,
    require_min_rows,
    smooth,
)
from meterlab.operators.features import (
    apply_minmax,
    assign_folds,
    attach_region,
    calendar_features,
    chrono_split,
    diff_features,
    feature_matrix,
    fit_minmax,
    interactions,
    lag_features,
    latest_history,
    linear_features,
    number_samples,
    observed_categories,
    one_hot,
    rolling_features,
    sequences,
)
from meterlab.operators.parsing import (
    conform,
    first_number,
    parse_measures,
    parse_timestamps,
    strict_number,
    usable_readings,
)
from meterlab.operators.quantiles import clip_outliers, exact_quantiles, iqr_fences
from meterlab.operators.series import Running, Series, order_series
from meterlab.operators.summaries import (
    actual_vs_predicted,
    cumulative_comparison,
    daily_consumption,
    downsample_dense,
    home_counts,
    prediction_report,
    quality_counts,
    regression_metrics,
    residuals,
)

__all__ = [
    "Running",
    "Series",
    "actual_vs_predicted",
    "apply_minmax",
    "assign_folds",
    "attach_region",
    "calendar_features",
    "chrono_split",
    "clip_outliers",
    "conform",
    "cumulative_comparison",
    "daily_consumption",
    "diff_features",
    "downsample_dense",
    "drop_faulty",
    "drop_incomplete",
    "exact_quantiles",
    "feature_matrix",
    "fill_across_homes",
    "fill_constants",
    "fill_within_home",
    "filter_consumption",
    "filter_homes",
    "filter_months",
    "first_number",
    "fit_minmax",
    "home_counts",
    "interactions",
    "interpolate",
    "iqr_fences",
    "is_faulty",
    "lag_features",
    "latest_history",
    "linear_features",
    "mask_zero_runs",
    "meter_delta",
    "missing_homes",
    "number_samples",
    "observed_categories",
    "one_hot",
    "order_series",
    "parse_measures",
    "parse_timestamps",
    "prediction_report",
    "quality_counts",
    "regression_metrics",
    "require_min_rows",
    "residuals",
    "rolling_features",
    "sequences",
    "smooth",
    "strict_number",
    "usable_readings",
]
