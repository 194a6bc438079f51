"""Build the product catalog from drafts: pricing, product IDs and supplier assignment."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, coalesce, col, count, lit, when

from shelfline.functions.choice import weighted_choice
from shelfline.functions.labels import product_code, product_title
from shelfline.functions.measures import decimal_ratio, exact, mean, round_to_cents
from shelfline.operators.frames import union_by_name
from shelfline.operators.ranking import add_row_numbers
from shelfline.sources.schemas import SCHEMAS

# Per-tier multipliers applied to a draft's base price and cost.
TIER_FACTORS = {"Budget": 0.8, "Standard": 1.0, "Premium": 1.3}

# Days of base demand covered by the reorder point, before applying the product's multiplier.
COVER_DAYS = 15

DEVICE_CATEGORIES = ("Laptops", "Tablets", "Monitors")
ACCESSORY_CATEGORIES = ("USB-C-Cables", "Mice", "Keyboards")


@dataclass(frozen=True)
class SourcingRule:
    """Supplier quotas for a set of categories and a tier. An omitted filter matches all products."""

    name: str
    quotas: Mapping[str, float]
    categories: Sequence[str] = ()
    tier: str | None = None

    def applies(self) -> Column:
        """Return a predicate that is true for products matching this rule."""
        matches_category = (
            col("category").isin(*self.categories) if self.categories else lit(True)
        )
        return (
            matches_category
            if self.tier is None
            else matches_category & (col("tier") == self.tier)
        )


# Rules are evaluated in order; the first match is used.
SOURCING_RULES = (
    SourcingRule("premium_device", {"SUP-01": 1.0}, DEVICE_CATEGORIES, "Premium"),
    SourcingRule("device", {"SUP-01": 0.6, "SUP-02": 0.4}, DEVICE_CATEGORIES),
    SourcingRule("accessory", {"SUP-02": 0.4, "SUP-03": 0.6}, ACCESSORY_CATEGORIES),
    SourcingRule("other", {"SUP-01": 0.3, "SUP-02": 0.4, "SUP-03": 0.3}),
)


def add_tier_pricing(
    drafts: DataFrame, tier_factors: Mapping[str, float] = TIER_FACTORS
) -> DataFrame:
    """Add rounded unit_price and unit_cost, and the margin_pct derived from them. Unknown tiers yield nulls."""
    tier_factor = coalesce(
        *[
            when(col("tier") == tier, exact(factor))
            for tier, factor in tier_factors.items()
        ]
    )
    scale = col("price_variation") * tier_factor
    margin = decimal_ratio((col("unit_price") - col("unit_cost")) * 100, "unit_price")
    return drafts.withColumns(
        {
            "unit_price": round_to_cents(col("base_price") * scale),
            "unit_cost": round_to_cents(col("base_cost") * scale),
        }
    ).withColumn("margin_pct", bround(margin, 1).cast("double"))


def add_product_labels(drafts: DataFrame) -> DataFrame:
    """Add a globally numbered product_id and a product_name with a per-category model letter."""
    numbered = add_row_numbers(drafts, "catalog_number", ["draft_id"])
    return (
        add_row_numbers(numbered, "model_number", ["draft_id"], within=["category"])
        .withColumn("product_id", product_code("category", "catalog_number"))
        .withColumn("product_name", product_title("category", "tier", "model_number"))
        .drop("catalog_number", "model_number")
    )


def reorder_point(cover_days: Column) -> Column:
    """Return the reorder point in units for `cover_days` of demand, rounded half to even."""
    units = col("base_demand_daily") * cover_days * col("reorder_point_multiplier")
    return bround(units).cast("bigint")


def add_stock_policy(products: DataFrame, cover_days: int = COVER_DAYS) -> DataFrame:
    """Add safety_stock_days (half of supply_days_target) and reorder_point_units."""
    return products.withColumns(
        {
            "safety_stock_days": bround(col("supply_days_target") / 2).cast("int"),
            "reorder_point_units": reorder_point(lit(cover_days)),
        }
    )


def assign_suppliers(
    drafts: DataFrame, rules: Sequence[SourcingRule] = SOURCING_RULES
) -> DataFrame:
    """Add sourcing_rule and supplier_id. The supplier is deterministic for a given rule and draft_id."""
    rule_names = [when(rule.applies(), rule.name) for rule in rules]
    supplier_ids = [
        when(rule.applies(), weighted_choice(["draft_id"], rule.quotas))
        for rule in rules
    ]
    return drafts.withColumns(
        {"sourcing_rule": coalesce(*rule_names), "supplier_id": coalesce(*supplier_ids)}
    )


def build_catalog_from_drafts(drafts: DataFrame) -> DataFrame:
    """Build rows in the products schema, retaining each row's source draft_id."""
    catalog = assign_suppliers(
        add_stock_policy(add_tier_pricing(add_product_labels(drafts)))
    )
    return catalog.select(*SCHEMAS["products"].names, "draft_id")


def _price_aggregates() -> list[Column]:
    return [
        count("*").alias("product_count"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        mean("unit_price").alias("avg_price"),
        avg("margin_pct").alias("avg_margin_pct"),
    ]


def compute_price_stats(products: DataFrame) -> DataFrame:
    """Return a single row with the product count, price range, and unweighted mean price and margin."""
    return products.agg(*_price_aggregates())


def compute_price_stats_by_dimension(products: DataFrame) -> DataFrame:
    """Compute the `compute_price_stats` metrics per category, tier and supplier in a single pass."""
    return (
        products.withColumnRenamed("supplier_id", "supplier")
        .unpivot(
            ["unit_price", "margin_pct"],
            ["category", "tier", "supplier"],
            "dimension",
            "dimension_value",
        )
        .dropna(subset="dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(*_price_aggregates())
    )


def catalog_summary(products: DataFrame) -> DataFrame:
    """Return the output of `compute_price_stats_by_dimension` plus a grand total row."""
    overall = compute_price_stats(products).withColumns(
        {"dimension": lit("all"), "dimension_value": lit("all")}
    )
    return union_by_name([compute_price_stats_by_dimension(products), overall])
