"""Naming of published chart views.

Views are the overall chart, the top-5 chart and one chart per category.
Only spaces in a category name become ``_`` in its view name, so ``+``,
``&``, ``/`` and non-ASCII letters survive and ``Public Lands`` and
``Public_Lands`` share one view.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollwise.functions.timestamps import format_in_zone, instant_literal

# Fixed view names and chart titles of the published pages.
OVERALL_VIEW = "overall"
TOP5_VIEW = "top_5_categories"
OVERALL_TITLE = "Hourly Calls by Category (Last 48 Hours)"
TOP5_TITLE = "Hourly Calls: Top 5 Categories"
CATEGORY_VIEW_PREFIX = "category_"
CATEGORY_TITLE_PREFIX = "Hourly Calls: "
VIEW_FILE_SUFFIX = ".html"

DISPLAY_ZONE = "America/New_York"
GENERATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_view(category: Column | str) -> Column:
    """``category_`` + name with every space replaced by ``_``."""
    return F.concat(F.lit(CATEGORY_VIEW_PREFIX), F.replace(_col(category), F.lit(" "), F.lit("_")))


def view_file_name(view: Column | str) -> Column:
    """File name of a view: its name plus ``.html``."""
    return F.concat(_col(view), F.lit(VIEW_FILE_SUFFIX))


def category_title(category: Column | str) -> Column:
    """``Hourly Calls: `` + the name exactly as it is."""
    return F.concat(F.lit(CATEGORY_TITLE_PREFIX), _col(category))


def view_label(file_name: Column | str) -> Column:
    """Menu label: ``.html`` removed, every ``_`` replaced by a space."""
    stem = F.replace(_col(file_name), F.lit(VIEW_FILE_SUFFIX), F.lit(""))
    return F.replace(stem, F.lit("_"), F.lit(" "))


def generated_at(as_of: str | datetime, zone: str = DISPLAY_ZONE) -> Column:
    """Refresh time to the second in ``zone``, independent of session and host zones."""
    return format_in_zone(instant_literal(as_of), zone, GENERATED_AT_FORMAT)
