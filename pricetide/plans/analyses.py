"""Run audits, analytics and models on a refreshed warehouse and publish the results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetide.analytics import discounts, history, markets
from pricetide.dashboard.charts import price_outliers
from pricetide.dashboard.cube import dashboard_cube
from pricetide.learning import classifiers, matching, pricing
from pricetide.learning.taxonomy import subcategory_taxonomy
from pricetide.models import publishing, staging
from pricetide.models.staging import PRICE_CAP, DetailLevel, PartitionStrategy
from pricetide.plans.refresh import FEED_TABLE
from pricetide.quality import audits
from pricetide.sources.warehouse import Warehouse

ANALYSIS_SCHEMA = "analysis"


@dataclass(frozen=True)
class StoredModels:
    """Accessors for a warehouse's data models. Reading the marts does not restage the feed."""

    warehouse: Warehouse
    feed_table: str = FEED_TABLE
    price_cap: int | None = PRICE_CAP

    def feed(self) -> DataFrame:
        return self.warehouse.read(self.feed_table)

    def rates(self) -> DataFrame:
        return self.warehouse.read(publishing.RATES)

    def clean(self) -> DataFrame:
        return staging.clean_observations(self.feed(), self.price_cap)

    def observations(self, detail: DetailLevel = DetailLevel.PRICES) -> DataFrame:
        return staging.dedup_observations(self.feed(), detail, self.price_cap)

    def staged(
        self,
        detail: DetailLevel = DetailLevel.PRICES,
        partition_strategy: PartitionStrategy = PartitionStrategy.KEY,
    ) -> DataFrame:
        return staging.stage_prices(
            self.feed(), self.rates(), detail, self.price_cap, partition_strategy
        )

    def products(self) -> DataFrame:
        return self.warehouse.read(publishing.DIM_PRODUCT)

    def report(self) -> DataFrame:
        return publishing.read_report(self.warehouse)


ANALYSES: dict[str, Callable[[StoredModels], DataFrame]] = {
    "currency_coverage": lambda m: audits.currency_coverage(
        m.observations(), m.rates()
    ),
    "duplicate_keys": lambda m: audits.duplicate_keys(m.clean()),
    "snapshot_completeness": lambda m: audits.snapshot_completeness(m.clean()),
    "dashboard_cube": lambda m: dashboard_cube(m.report()),
    "price_outliers": lambda m: price_outliers(m.report()),
    "price_changes": lambda m: history.price_changes(m.observations()),
    "price_spikes": lambda m: history.price_spikes(m.observations()),
    "like_for_like_index": lambda m: history.like_for_like_index(m.observations()),
    "assortment_changes": lambda m: history.assortment_changes(m.clean()),
    "discount_performance": lambda m: discounts.discount_performance(m.report()),
    "discount_episodes": lambda m: discounts.discount_episodes(m.observations()),
    "cross_market_spread": lambda m: markets.cross_market_spread(m.staged()),
    "market_pair_gaps": lambda m: markets.market_pair_gaps(m.staged()),
    "premium_skus_per_market": lambda m: markets.premium_skus_per_market(m.report()),
    "product_families": lambda m: matching.product_families(
        m.observations(DetailLevel.NAMES)
    ),
    "subcategory_taxonomy": lambda m: subcategory_taxonomy(m.feed()),
    "predict_category": lambda m: classifiers.predict_category(m.products()),
    "market_price_levels": lambda m: pricing.market_price_levels(m.staged()),
    "expected_list_prices": lambda m: pricing.expected_list_prices(m.report()),
    "price_tiers": lambda m: pricing.price_tiers(m.report()),
    "price_forecast": lambda m: pricing.price_forecast(m.report()),
}


def publish_analysis(models: StoredModels, name: str) -> DataFrame:
    """Run the named analysis and overwrite the table ``analysis.<name>`` with its result."""
    return models.warehouse.publish(f"{ANALYSIS_SCHEMA}.{name}", ANALYSES[name](models))
