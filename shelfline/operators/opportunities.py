"""Combine the ordering policy's five lost revenue and cost savings scenarios into one opportunity report."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from shelfline.defaults import DISRUPTED_CATEGORY, DISRUPTION_PERIOD, PEAK_EVENT_PERIOD
from shelfline.functions.dates import Period
from shelfline.functions.measures import mean, percent, total
from shelfline.operators.frames import combine_single_row_frames, union_by_name
from shelfline.operators.incidents import (
    demand_spike,
    disruption_loss,
    estimate_spike_stockout_loss,
)
from shelfline.operators.procurement import (
    estimate_consolidation_waste,
    find_discount_near_misses,
)
from shelfline.operators.ranking import top_k
from shelfline.operators.sourcing import compute_supplier_switch_savings
from shelfline.sources.tables import Tables

# Scenario name -> (kind, description), in report order.
SCENARIOS = {
    "spike": ("lost_revenue", "Orders stay at their normal size through a demand peak"),
    "disruption": (
        "lost_revenue",
        "Orders are not brought forward ahead of a supply disruption",
    ),
    "near_miss": ("cost_savings", "Orders stop just short of a volume discount"),
    "consolidation": (
        "cost_savings",
        "Orders to one supplier on one day are shipped separately",
    ),
    "supplier_switch": (
        "cost_savings",
        "Orders go to the usual supplier although another quotes less",
    ),
}

# The goal is to reduce the total opportunity to this fraction of its current value.
GOAL_SHARE = 0.3


@dataclass(frozen=True)
class ScenarioCases:
    """The products, orders and supplier-days affected by each scenario, plus the peak and disruption periods."""

    spikes: DataFrame
    spike_losses: DataFrame
    disruption_losses: DataFrame
    near_misses: DataFrame
    consolidations: DataFrame
    supplier_switches: DataFrame
    peak: Period
    disruption: Period


def find_scenario_cases(
    tables: Tables,
    peak: Period = PEAK_EVENT_PERIOD,
    disruption: Period = DISRUPTION_PERIOD,
    category: str = DISRUPTED_CATEGORY,
) -> ScenarioCases:
    """Find the cases for each scenario in a dataset. supplier_switches is empty if there are no supplier quotes."""
    sales = tables.sales
    snapshots = tables.snapshots
    orders = tables.orders
    products = tables.products
    suppliers = tables.suppliers
    return ScenarioCases(
        spikes=demand_spike(sales, peak),
        spike_losses=estimate_spike_stockout_loss(snapshots, sales, products, peak),
        disruption_losses=disruption_loss(snapshots, products, category, disruption),
        near_misses=find_discount_near_misses(orders, suppliers),
        consolidations=estimate_consolidation_waste(orders),
        supplier_switches=compute_supplier_switch_savings(
            orders, tables.read_or_empty("supplier_quotes"), suppliers
        ),
        peak=peak,
        disruption=disruption,
    )


def summarize_scenarios(cases: ScenarioCases) -> DataFrame:
    """Return one row per scenario with its amount, number of affected cases and a scenario-specific measure.

    The measures are the mean demand multiplier of all products during the peak, the stockout days during the
    disruption, and the mean savings per near miss and per supplier-day. The spike and disruption rows also have
    duration_days, calculated as in the event calendar (end date minus start date).
    """

    def summarize(
        scenario: str, df: DataFrame, amount_column: str, measure: Column | None = None
    ) -> DataFrame:
        kind, description = SCENARIOS[scenario]
        return df.agg(
            lit(scenario).alias("scenario"),
            lit(kind).alias("kind"),
            lit(description).alias("description"),
            total(amount_column).cast("double").alias("amount"),
            count("*").alias("affected"),
            lit(measure).cast("double").alias("measure"),
        )

    mean_multiplier = cases.spikes.agg(avg("demand_multiplier").alias("measure"))
    duration_days = when(col("scenario") == "spike", cases.peak.days - 1)
    duration_days = duration_days.when(
        col("scenario") == "disruption", cases.disruption.days - 1
    )
    return union_by_name(
        [
            combine_single_row_frames(
                summarize("spike", cases.spike_losses, "potential_additional_revenue"),
                mean_multiplier,
            ),
            summarize(
                "disruption",
                cases.disruption_losses,
                "lost_revenue",
                total("stockout_days"),
            ),
            summarize(
                "near_miss",
                cases.near_misses,
                "potential_savings",
                mean("potential_savings"),
            ),
            summarize(
                "consolidation",
                cases.consolidations,
                "wasted_shipping",
                mean("wasted_shipping"),
            ),
            summarize("supplier_switch", cases.supplier_switches, "potential_savings"),
        ]
    ).withColumn("duration_days", duration_days)


def opportunity_report(summaries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build one nested row with the ordered scenarios, their shares, and the total relative to spend and revenue."""
    summary_by_scenario = map_from_entries(
        collect_list(struct("scenario", struct(*summaries.columns)))
    )
    scenarios = summaries.agg(
        array(*[summary_by_scenario[name] for name in SCENARIOS]).alias("scenarios")
    )
    total_opportunity = col("total_opportunity")
    with_shares = transform(
        "scenarios",
        lambda row: row.withField("share_pct", percent(row.amount, total_opportunity)),
    )
    return (
        combine_single_row_frames(
            scenarios, metrics.select("total_procurement", "total_revenue")
        )
        .withColumn(
            "total_opportunity",
            aggregate("scenarios", lit(0.0), lambda acc, row: acc + row.amount),
        )
        .withColumns(
            {
                "scenarios": with_shares,
                "pct_of_procurement": percent(total_opportunity, "total_procurement"),
                "pct_of_revenue": percent(total_opportunity, "total_revenue"),
                "goal": total_opportunity * GOAL_SHARE,
            }
        )
    )


def flatten_opportunity_report(report: DataFrame) -> DataFrame:
    """Flatten the nested report into one row per scenario."""
    total_columns = [
        "total_opportunity",
        "pct_of_procurement",
        "pct_of_revenue",
        "goal",
    ]
    return report.select(inline("scenarios"), *total_columns).drop(
        "description", "duration_days"
    )


def top_opportunities(cases: ScenarioCases) -> DataFrame:
    """Return the highest-scoring cases of each type for buyers to review, breaking ties by entity."""

    def rank_top_cases(
        list_name: str, df: DataFrame, entity: Column, score_column: str, k: int
    ) -> DataFrame:
        scored = df.select(
            entity.alias("entity"), col(score_column).alias("score")
        ).dropna(subset="score")
        return top_k(scored, k, [desc("score"), "entity"]).select(
            lit(list_name).alias("list_name"),
            "place",
            "entity",
            col("score").cast("double"),
        )

    product_id = col("product_id")
    supplier_day = concat_ws(" ", col("order_date").cast("string"), "supplier_id")
    return union_by_name(
        [
            rank_top_cases("spike", cases.spikes, product_id, "demand_multiplier", 10),
            rank_top_cases(
                "spike_loss",
                cases.spike_losses,
                product_id,
                "potential_additional_revenue",
                10,
            ),
            rank_top_cases(
                "disruption", cases.disruption_losses, product_id, "lost_revenue", 5
            ),
            rank_top_cases(
                "near_miss", cases.near_misses, col("order_id"), "potential_savings", 10
            ),
            rank_top_cases(
                "consolidation",
                cases.consolidations,
                supplier_day,
                "wasted_shipping",
                10,
            ),
        ]
    )
