"""Apply grouping and filters on dimension columns to the related fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.sales import SALES_SUMS
from tillhouse.model.layout import DIMENSION_KEYS, RELATIONSHIPS
from tillhouse.model.tables import DerivedModel, Model
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

SALES_TABLE = "fact_transactions"

# These `dim_coupon` column names collide with columns in other dimensions.
_COUPON_COLUMN_RENAMES = {
    "campaign": "coupon_campaign",
    "redemption_count": "coupon_redemption_count",
}

# Unless the model is stored, each use of these tables would rescan the sales or the promotion feed.
_LARGE_SOURCE_TABLES = ("dim_household", "dim_store", "fact_causal_weekly")


def group_name(column: str) -> str:
    """Return an alias for a grouping column that avoids collisions with fact table columns."""
    return f"by_{column}"


def get_related_dimensions(table: str) -> set[str]:
    """Return the dimensions whose filters propagate to `table`."""
    return {rel.parent_table for rel in RELATIONSHIPS if rel.child_table == table} or {
        table
    }


@dataclass(frozen=True, eq=False)
class Selection:
    """The grouping columns (`by`) and dimension filters (`filters`) used to evaluate measures.

    Attributes:
        folder: Directory where shared intermediate results are materialized once; see `sharing`.
        shared: Cache of materialized DataFrames by table name, reused by derived selections.
        widest: The covering selection used to build the shared sales extract.
    """

    model: Model
    by: tuple[str, ...]
    filters: Mapping[str, Any]
    dimension_of: Mapping[str, str]
    folder: str | None = None
    shared: dict[str, DataFrame] = field(default_factory=dict)
    widest: Selection | None = None

    @classmethod
    def of(
        cls, model: Model, by: Sequence[str], filters: Mapping[str, Any]
    ) -> Selection:
        """Create a selection, resolving each grouping and filter column to its dimension."""
        requested_cols = {*by, *filters}
        dimension_by_col = {}
        for dimension in DIMENSION_KEYS:
            if requested_cols - set(dimension_by_col):
                columns = _rename_dimension_columns(
                    model.table(dimension), dimension
                ).columns
                dimension_by_col |= dict.fromkeys(
                    requested_cols.intersection(columns), dimension
                )
        if unknown := requested_cols - set(dimension_by_col):
            raise ValueError(f"no dimension has the columns {sorted(unknown)}")
        return cls(model, tuple(by), dict(filters), dimension_by_col)

    def without(
        self, columns: Iterable[str] = (), dimensions: Iterable[str] = ()
    ) -> Selection:
        """Return a copy without grouping or filters on the given columns and dimensions."""
        excluded_cols = {
            *columns,
            *(
                name
                for name, dimension in self.dimension_of.items()
                if dimension in dimensions
            ),
        }
        return replace(
            self,
            by=tuple(name for name in self.by if name not in excluded_cols),
            filters={
                name: condition
                for name, condition in self.filters.items()
                if name not in excluded_cols
            },
        )

    def sharing(self, folder: str, widest: Selection | None) -> Selection:
        """Return a copy that materializes derived tables once and reads sales from an extract for `widest`.

        `widest` may differ from this selection only by having fewer date filters.
        """
        cache: dict[str, DataFrame] = {}
        widest = widest and replace(widest, folder=folder, shared=cache)
        return replace(self, folder=folder, shared=cache, widest=widest)

    def groups(self, table: str) -> list[str]:
        """Return the `group_name` aliases of the grouping columns that apply to `table`."""
        return [group_name(name) for name in self._reaching(table, self.by)]

    def members(self, dimension: str) -> DataFrame:
        """Return the filtered rows of `dimension` with its aliased grouping columns added."""
        df = _rename_dimension_columns(self._table(dimension), dimension)
        for name in self._reaching(dimension, self.filters):
            df = df.where(_filter_predicate(name, self.filters[name]))
        return df.withColumns(
            {
                group_name(name): F.col(name)
                for name in self._reaching(dimension, self.by)
            }
        )

    def rows(self, fact: str) -> DataFrame:
        """Return `fact` filtered by its related dimensions, with their aliased grouping columns added.

        Only dimensions used for grouping or filtering are joined. Rows with no dimension match go into
        a null group unless that dimension is filtered. A weekly row counts once in each group that
        contains a day of its week.
        """
        if fact == SALES_TABLE:
            return self._joined(
                self._sales_of_selected_days(),
                fact,
                get_related_dimensions(fact),
                self.model.table(fact),
            )
        return self._joined(
            self._table(fact), fact, get_related_dimensions(fact), self._table(fact)
        )

    def trips(self) -> DataFrame:
        """Return the selected sales lines, reading from the shared extract if one is configured.

        Unlike `rows`, this guarantees only the basket, household, day, grouping and amount columns.
        """
        if self.widest is None:
            return self.rows(SALES_TABLE)
        if SALES_TABLE not in self.shared:
            self.shared[SALES_TABLE] = materialize(
                self.widest._trip_lines(), self.folder
            )
        return self._joined(
            self.shared[SALES_TABLE],
            SALES_TABLE,
            {"dim_date"},
            self.shared[SALES_TABLE],
        )

    def aggregate(self, table: str, **aggregates: Column) -> DataFrame:
        """Aggregate the selected rows of a fact or dimension table by the applicable grouping columns."""
        df = self.members(table) if table in DIMENSION_KEYS else self.rows(table)
        return df.groupBy(self.groups(table)).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    def aggregate_trips(self, **aggregates: Column) -> DataFrame:
        """Aggregate sales as `aggregate` does, using only the columns available from `trips`."""
        return (
            self.trips()
            .groupBy(self.groups(SALES_TABLE))
            .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        )

    def _trip_lines(self) -> DataFrame:
        """Build the shared sales extract at line grain.

        Baskets have so few lines per group that pre-aggregating would cost more than it saves.
        """
        non_date_dims = get_related_dimensions(SALES_TABLE) - {"dim_date"}
        sales_lines = self._joined(
            self._sales_of_selected_days(),
            SALES_TABLE,
            non_date_dims,
            self.model.table(SALES_TABLE),
        )
        key_cols = [
            *self.without(dimensions=["dim_date"]).groups(SALES_TABLE),
            "household_key",
            "basket_id",
            "day",
        ]
        return sales_lines.select(*key_cols, *SALES_SUMS.values())

    def _sales_of_selected_days(self) -> DataFrame:
        """Push date filters down to the sales scan as a day range. The `dim_date` join applies the exact filters later."""
        if not self._reaching("dim_date", self.filters):
            return self.model.table(SALES_TABLE)
        first_day, last_day = (
            self.members("dim_date").agg(F.min("day_idx"), F.max("day_idx")).first()
        )
        return self.model.sales_between(first_day or 1, last_day or 0)

    def _joined(
        self, df: DataFrame, fact: str, dimensions: set[str], source: DataFrame
    ) -> DataFrame:
        for rel in RELATIONSHIPS:
            group_cols = self.groups(rel.parent_table)
            is_filtered = bool(self._reaching(rel.parent_table, self.filters))
            if (
                rel.child_table != fact
                or rel.parent_table not in dimensions
                or not (group_cols or is_filtered)
            ):
                continue
            join_key = F.col(rel.parent_column).alias(rel.child_column)
            dim_df = self.members(rel.parent_table).select(join_key, *group_cols)
            if rel.parent_column != DIMENSION_KEYS[rel.parent_table]:
                dim_df = dim_df.distinct()
            how = "left" if not is_filtered else "inner" if group_cols else "left_semi"
            df = lookup(df, dim_df, [rel.child_column], how, source)
        return df

    def _table(self, name: str) -> DataFrame:
        if (
            self.folder is None
            or name not in _LARGE_SOURCE_TABLES
            or not isinstance(self.model, DerivedModel)
        ):
            return self.model.table(name)
        if name not in self.shared:
            self.shared[name] = materialize(self.model.table(name), self.folder)
        return self.shared[name]

    def _reaching(self, table: str, columns: Iterable[str]) -> list[str]:
        return [
            name
            for name in columns
            if self.dimension_of[name] in get_related_dimensions(table)
        ]


def _rename_dimension_columns(df: DataFrame, dimension: str) -> DataFrame:
    return (
        df.withColumnsRenamed(_COUPON_COLUMN_RENAMES)
        if dimension == "dim_coupon"
        else df
    )


def _filter_predicate(column: str, condition: Any) -> Column:
    if isinstance(condition, Column):
        return condition
    values = (
        list(condition)
        if isinstance(condition, (list, tuple, set, frozenset, range))
        else [condition]
    )
    is_match = F.col(column).isin([value for value in values if value is not None])
    return is_match | F.col(column).isNull() if None in values else is_match
