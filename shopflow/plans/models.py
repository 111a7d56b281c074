"""Compose the staging, intermediate and mart models from raw DataFrames.

``RawTables`` holds one DataFrame per raw table, read once, so every model of a
run is derived from the same snapshot of the inputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm.bitmaps import maybe_among
from shopflow.operators import sales, staging, support
from shopflow.sources.raw import source_scan


@dataclass
class RawTables:
    spark: SparkSession
    base_dir: str
    #: Paths or catalog names of tables that lie elsewhere, such as a job's output.
    locations: dict[str, str] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        return source_scan(self.spark, self.base_dir, name, self.locations.get(name))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("raw_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw("raw_order_items"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw("raw_products"))

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw("raw_users"))

    @cached_property
    def stg_support_tickets(self) -> DataFrame:
        return staging.stg_support_tickets(self.raw("support_tickets"))

    @cached_property
    def attempts_typed(self) -> DataFrame:
        return staging.attempts_typed(self.raw("extraction_attempts"))

    @cached_property
    def attempts_successful(self) -> DataFrame:
        return staging.attempts_successful(self.attempts_typed)

    @cached_property
    def stg_ticket_extractions(self) -> DataFrame:
        return staging.stg_ticket_extractions(self.raw("extraction_attempts"))

    @cached_property
    def enriched(self) -> DataFrame:
        return sales.int_order_items_enriched(
            self.stg_order_items, self.stg_orders, self.stg_products, self.stg_users)

    @cached_property
    def order_revenue(self) -> DataFrame:
        return sales.int_order_revenue(self.enriched)

    @cached_property
    def ticket_order_revenue(self) -> DataFrame:
        """Revenue of the orders that have a ticket; few do, so most others are neither shuffled nor sorted."""
        asked = self.stg_support_tickets.select("order_id").where("order_id is not null").distinct()
        items, orders = (maybe_among(rows, "order_id", asked) for rows in (self.stg_order_items, self.stg_orders))
        enriched = sales.int_order_items_enriched(items, orders, self.stg_products, self.stg_users)
        return sales.int_order_revenue(enriched.join(asked, "order_id", "left_semi"))

    @cached_property
    def product_performance(self) -> DataFrame:
        return sales.int_product_performance(self.enriched, self.stg_products)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return sales.fct_orders(self.order_revenue)

    @cached_property
    def fct_returns(self) -> DataFrame:
        return sales.fct_returns(self.enriched)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return sales.dim_customer(self.stg_users)

    @cached_property
    def dim_product(self) -> DataFrame:
        return sales.dim_product(self.stg_products)

    @cached_property
    def ticket_enriched_orders(self) -> DataFrame:
        return support.int_ticket_enriched_orders(
            self.stg_support_tickets, self.stg_ticket_extractions, self.ticket_order_revenue)

    @cached_property
    def fct_support_issues(self) -> DataFrame:
        return support.fct_support_issues(self.ticket_enriched_orders, self.ticket_order_revenue)
