"""Column expressions shared by the staging jobs and the reports."""

from marketlake.functions.measures import (
    category, date_id, day_label, days_late, gmv_line, hour_label, iso_weekday, month_start,
    ratio, ratio_or_zero, sum_money,
)

__all__ = ["category", "date_id", "day_label", "days_late", "gmv_line", "hour_label",
           "iso_weekday", "month_start", "ratio", "ratio_or_zero", "sum_money"]
