"""Dashboard views, and the filters and slicers they apply to the fact tables."""

import calendar
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from tallymart.functions.dates import key_month_start, key_year_month, key_year_start
from tallymart.plans.paths import Path, resolve_filter_paths
from tallymart.schema.gold import DATE_ROLES, GOLD, Relationship

UNKNOWN = "unknown"

# Slicers available on the dashboard pages. Their values are lowercase.
SLICERS = {
    "year": "dim_date.year",
    "year_month": "dim_date.year_month",
    "segment": "dim_customer.customer_segment",
    "state": "dim_geolocation.geolocation_state",
    "delivery_band": "dim_order.delivery_days_band",
    "category": "dim_product.product_category_name",
    "discount_rate": "fact_sales.discount_rate",
    "payment_type": "fact_payments.payment_type",
}

# The relationship to the date dimension that each date role activates.
DATE_LINKS = {
    **{name: f"dim_order.{role.key}" for name, role in DATE_ROLES.items()},
    "shipping_limit": "fact_sales.shipping_limit_date_key",
}

# Prefix lengths for slicers that are a prefix of the date string and need no join to the date dimension.
_DATE_PREFIXES = {"year": 4, "year_month": 7}


@dataclass(frozen=True)
class View:
    """A dashboard view that slices and filters by attributes.

    An attribute is a slicer name, or any gold column as ``table.column`` with its values matched as exact strings.
    ``filters`` lists the allowed values per attribute. ``using`` names inactive relationships to activate.
    """

    sliced_by: str | None = None
    filters: Mapping[str, Collection[str]] = field(default_factory=dict)
    using: Collection[str] = ()


class Selection(NamedTuple):
    """A view resolved against one fact table, as names of the columns that ``ViewFilterBuilder.labelled`` adds.

    ``member`` is None if the slicer doesn't apply to the fact table. Views that differ only in attributes
    that don't apply to it have equal selections.
    """

    passes: str
    member: str | None


def parse_saved_views(views_df: DataFrame) -> dict[int, View]:
    """Collect the small set of saved views, keyed by ID. Ignore unknown slicers and date roles, and null filters."""
    views = {}
    for row in views_df.collect():
        filters = defaultdict(set)
        for attribute, value in filter(None, row.filters or ()):
            if attribute in SLICERS and value is not None:
                filters[attribute].add(value)
        using = [DATE_LINKS[row.date_role]] if row.date_role in DATE_LINKS else []
        views[row.view_id] = View(
            row.sliced_by if row.sliced_by in SLICERS else None, dict(filters), using
        )
    return views


class ViewFilterBuilder:
    """Translates views into filter conditions on one fact table and tracks the required columns in ``lookups``.

    Filters propagate in one direction, from a dimension to the fact tables that reference it. A product filter
    therefore affects revenue but not payments, and a filter on a fact table's own column affects no other fact table.
    """

    def __init__(self, fact: str, model: Collection[Relationship]):
        self._fact, self._model = fact, model
        self._names: dict[tuple[Path, str], str] = {}
        self._texts: dict[tuple[str, str], str] = {}
        self._conditions: dict[tuple, str] = {}

    @property
    def lookups(self) -> dict[str, tuple[Path, Column]]:
        return {
            name: (path, col(column)) for (path, column), name in self._names.items()
        }

    @property
    def groups(self) -> list[Column]:
        """The lookup columns to group by, with date keys truncated to the granularity the views need."""
        group_cols = []
        for name in self._names.values():
            attributes = {
                attribute for attribute, source_col in self._texts if source_col == name
            }
            period_start = (
                key_month_start(name)
                if "year_month" in attributes
                else key_year_start(name)
            )
            group_cols.append(
                period_start.alias(name)
                if attributes <= _DATE_PREFIXES.keys()
                else col(name)
            )
        return group_cols

    def select(self, view: View) -> Selection:
        paths = resolve_filter_paths(self._fact, self._model, view.using)
        filters = []
        for attribute, values in view.filters.items():
            if source_col := self._source(attribute, paths):
                values = sorted(
                    {
                        value.lower() if attribute in SLICERS else value
                        for value in values
                    }
                )
                filters.append(
                    (
                        self._text_name(attribute, source_col),
                        attribute,
                        source_col,
                        tuple(values),
                    )
                )
        filter_col = self._conditions.setdefault(
            tuple(sorted(filters)), f"passes_{len(self._conditions)}"
        )
        source_col = view.sliced_by and self._source(view.sliced_by, paths)
        return Selection(
            filter_col,
            self._text_name(view.sliced_by, source_col) if source_col else None,
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the selections' label and filter columns, once for all views. ``df`` must have the lookup columns."""
        labels = {
            name: _normalize_attribute(attribute, source_col)
            for (attribute, source_col), name in self._texts.items()
        }
        conditions = dict.fromkeys(self._conditions.values(), lit(True))
        for filters, name in self._conditions.items():
            for label_col, attribute, source_col, values in filters:
                conditions[name] &= col(label_col).isin(
                    list(values)
                ) & _date_range_predicate(attribute, source_col, list(values))
        return df.withColumns(labels).withColumns(conditions)

    def _text_name(self, attribute: str, source_col: str) -> str:
        return self._texts.setdefault(
            (attribute, source_col), f"text_{len(self._texts)}"
        )

    def _source(self, attribute: str, paths: Mapping[str, Path]) -> str | None:
        """Register the attribute's lookup column and return its name, or None if the fact has no join path to it."""
        table, _, column = SLICERS.get(attribute, attribute).partition(".")
        if table not in GOLD or column not in GOLD[table].columns:
            raise ValueError(f"Unknown attribute: {attribute}")
        if (path := paths.get(table)) is None:
            return None
        if attribute in _DATE_PREFIXES:
            path, column = path[:-1], path[-1].column
        return self._names.setdefault((path, column), f"attribute_{len(self._names)}")


def _normalize_attribute(attribute: str, source_col: str) -> Column:
    label = col(source_col).cast("string")
    if attribute in _DATE_PREFIXES:
        label = key_year_month(source_col).substr(1, _DATE_PREFIXES[attribute])
    return coalesce(lower(label) if attribute in SLICERS else label, lit(UNKNOWN))


def _date_range_predicate(attribute: str, key_col: str, values: list[str]) -> Column:
    """Build a redundant date key range predicate for a year or month filter, to enable file skipping."""
    are_dates = values and all(
        re.fullmatch("[1-9][0-9]{3}(-0[1-9]|-1[0-2])?", value) for value in values
    )
    if not are_dates or {len(value) for value in values} != {
        _DATE_PREFIXES.get(attribute)
    }:
        return lit(True)
    start_month, end_month = (
        int(month.replace("-", "")[:6])
        for month in (f"{values[0]}-01", f"{values[-1]}-12")
    )
    return col(key_col).between(
        start_month * 100 + 1,
        end_month * 100 + calendar.monthrange(*divmod(end_month, 100))[1],
    )
