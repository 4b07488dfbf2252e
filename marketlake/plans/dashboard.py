"""One dashboard page load: the nine endpoint reports from one star snapshot.

The snapshot is resolved once (the current published run), persisted, and all
nine reports read it, so a page never mixes two refreshes.  Each endpoint's
rows are returned as JSON documents in display order, as the page receives
them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.keys import packed_id
from marketlake.plans import reports
from marketlake.plans.star import Star


def endpoints(star: Star) -> dict[str, DataFrame]:
    """The nine endpoint reports of one page, by endpoint name."""
    return {
        "kpi_overview": reports.kpi_overview(star),
        "sales_trend": reports.sales_trend(star, "day"),
        "transaction_by_year": reports.transaction_by_year(star),
        "best_category_by_orders": reports.best_category_by_orders(star, 8),
        "payment_mix": reports.payment_mix_rows(star),
        "orders_revenue_by_dow": reports.orders_revenue_by_dow(star),
        "orders_revenue_by_hour": reports.orders_revenue_by_hour(star),
        "state_key_metrics": reports.state_key_metrics(star).unionByName(
            reports.state_key_metrics_total(star)),
        "category_key_metrics": reports.category_key_metrics(star).unionByName(
            reports.category_key_metrics_total(star)),
    }


def page_load(star: Star) -> DataFrame:
    """All endpoint rows of one page: endpoint, row number and the row as JSON."""
    # Endpoints only count orders, so their ids may be shuffled at half their length.
    fact = star.fact.withColumn("order_id", packed_id("order_id")).persist(StorageLevel.MEMORY_AND_DISK)
    snapshot = Star(fact=fact, dims=star.dims, staging=star.staging)
    parts = []
    for name, df in endpoints(snapshot).items():
        doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                        {"ignoreNullFields": "false"})
        numbered = df.select(F.lit(name).alias("endpoint"), doc.alias("payload"),
                             F.monotonically_increasing_id().alias("__order"))
        parts.append(numbered.withColumn(
            "row_no", F.row_number().over(Window.orderBy("__order")).cast("int")))
    return reduce(DataFrame.unionByName, parts).select("endpoint", "row_no", "payload")
