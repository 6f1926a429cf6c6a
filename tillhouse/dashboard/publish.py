"""Write the tables of all five pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.dashboard import (
    category_page,
    demographic_page,
    marketing_page,
    promotion_page,
    spend_page,
)
from tillhouse.dashboard.data import DashboardData
from tillhouse.model.tables import Model
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.sources.files import join_path
from tillhouse.sources.scratch import temporary_folder
from tillhouse.sources.tables import write_table

PageTableBuilder = Callable[[DashboardData], DataFrame]

PAGES: dict[str, tuple[PageTableBuilder, ...]] = {
    "spend_trends": spend_page.TABLES,
    "categories": category_page.TABLES,
    "demographics": demographic_page.TABLES,
    "marketing": marketing_page.TABLES,
    "promotions": promotion_page.TABLES,
}


def publish_dashboard(model: Model, dashboard_dir: str) -> DataFrame:
    """Write every table to `dashboard_dir/<page>/<table>`, replacing the earlier one.

    Returns:
        `page`, `table_name` and `row_count` of each stored table.
    """
    data = DashboardData(model)

    def publish(entry: tuple[str, PageTableBuilder]) -> tuple[str, str, int]:
        page, table = entry
        return (
            page,
            table.__name__,
            write_table(
                table(data), join_path(dashboard_dir, page, table.__name__)
            ).count(),
        )

    entries = [(page, table) for page, tables in PAGES.items() for table in tables]
    with temporary_folder(model.spark, "dashboard-summaries") as folder:
        data.store_summaries(folder)
        published = run_concurrently(model.spark, publish, entries)
    return create_literal_df(
        model.spark, published, "page string, table_name string, row_count long"
    )
