"""Inventory snapshot analytics: stockouts, reorder alerts, turnover and warehouse utilization.

A stockout is a snapshot flagged as having zero closing stock, whether or not a sale was lost. Stockout days are
counted per position (product and warehouse): a product out of stock in three warehouses on one date counts as three.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    greatest,
    lit,
    max_by,
    when,
    year,
)

from shelfline.functions.measures import (
    decimal_ratio,
    from_hundredths,
    to_hundredths,
    mean,
    cast_money,
    percent,
    ratio,
    total,
)
from shelfline.operators.day_blocks import pack_days, aggregate_by_day, unpack_days
from shelfline.operators.frames import (
    left_join_dimension,
    inner_join_dimension,
    salted_join,
    union_by_name,
)
from shelfline.operators.ranking import add_row_numbers, top_k
from shelfline.sources.schemas import POSITION_KEY

SNAPSHOT_KEY = ["snapshot_date", *POSITION_KEY]


def is_stockout() -> Column:
    """Return whether a snapshot is flagged as out of stock."""
    return col("stockout") == 1


def planned_loss() -> Column:
    """Estimate lost revenue as stockout_days times the product's planned daily demand and unit price.

    This is an upper estimate, since a stockout in one warehouse is attributed the demand of all warehouses.
    """
    return cast_money(
        col("stockout_days") * col("base_demand_daily") * col("unit_price")
    )


def shortage_units() -> Column:
    """Return the units short of the catalog reorder point, or 0 if there is no shortage or either value is null."""
    return greatest(col("reorder_point_units") - col("units_on_hand"), lit(0))


def over_capacity() -> Column:
    """Return whether units, stock_value or stock_weight_kg exceed the warehouse limit. Null limits are ignored."""
    exceeds_any_limit = (
        (col("units") > col("max_units"))
        | (col("stock_value") > col("max_value_usd"))
        | (col("stock_weight_kg") > col("max_weight_kg"))
    )
    return coalesce(exceeds_any_limit, lit(False))


def get_stock_counts(snapshots: DataFrame) -> DataFrame:
    """Return one units_on_hand value for each position and day that has a stock count."""
    return aggregate_by_day(
        snapshots, POSITION_KEY, "snapshot_date", units_on_hand=F.max
    )


def get_stockout_dates(snapshots: DataFrame) -> DataFrame:
    """Return the distinct position and date combinations with a stockout."""
    return snapshots.filter(is_stockout()).select(SNAPSHOT_KEY).distinct()


def count_product_stockout_days(snapshots: DataFrame) -> DataFrame:
    """Count stockout snapshots per product, including duplicates. Products without stockouts are omitted."""
    return (
        snapshots.filter(is_stockout())
        .groupBy("product_id")
        .agg(count("*").alias("stockout_days"))
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each position, even if it is stale or its stock count is null.

    Uses an aggregation instead of a window so that each scan task shuffles only one row per position.
    """
    value_columns = [name for name in snapshots.columns if name not in SNAPSHOT_KEY]
    return snapshots.groupBy(*POSITION_KEY).agg(
        F.max("snapshot_date").alias("snapshot_date"),
        *[max_by(name, "snapshot_date").alias(name) for name in value_columns],
    )


def reorder_signals(snapshots: DataFrame) -> DataFrame:
    """Return the days on which a position was at or below its reorder point with nothing on order."""
    needs_order = (col("units_on_hand") <= col("reorder_point")) & (
        col("units_on_order") == 0
    )
    return (
        snapshots.filter(needs_order)
        .select(*SNAPSHOT_KEY, "units_on_hand", "reorder_point")
        .distinct()
    )


def find_reorder_alerts(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Return positions whose latest stock count is strictly below the catalog reorder point, ignoring open orders."""
    product_columns = ["product_name", "supplier_id"]
    return (
        inner_join_dimension(
            get_latest_snapshots(snapshots),
            products,
            "product_id",
            *product_columns,
            "reorder_point_units",
        )
        .select(
            *POSITION_KEY,
            "snapshot_date",
            *product_columns,
            "units_on_hand",
            "reorder_point_units",
        )
        .withColumn("shortage_units", shortage_units())
        .filter(col("shortage_units") > 0)
    )


def rank_warehouses_by_stockout_rate(snapshots: DataFrame) -> DataFrame:
    """Rank warehouses by the share of their snapshots that are stockouts, highest first."""
    rates = (
        snapshots.groupBy("warehouse_id")
        .agg(
            count("*").alias("total_snapshots"),
            count_if(is_stockout()).alias("stockout_count"),
        )
        .withColumn("stockout_pct", percent("stockout_count", "total_snapshots"))
    )
    rate_desc = decimal_ratio(
        "stockout_count", "total_snapshots", whole_digits=15
    ).desc()
    ranked = add_row_numbers(rates, "place", [rate_desc, "warehouse_id"])
    return ranked.withColumn("place", col("place").cast("int"))


def top_stockout_products(
    snapshots: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` products with the most stockout days. Products not in the catalog are kept with a null name."""
    enriched = left_join_dimension(
        count_product_stockout_days(snapshots),
        products,
        "product_id",
        "product_name",
        "category",
    )
    return top_k(enriched, k, [desc("stockout_days"), "product_id"]).select(
        "product_id", "place", "product_name", "category", "stockout_days"
    )


def stockout_histories(snapshots: DataFrame) -> DataFrame:
    """Compute total_days, stockout_days and avg_inventory for each product with at least one stockout."""
    return (
        snapshots.groupBy("product_id")
        .agg(
            count("*").alias("total_days"),
            count_if(is_stockout()).alias("stockout_days"),
            avg("units_on_hand").alias("avg_inventory"),
        )
        .filter(col("stockout_days") > 0)
    )


def stockouts_by_product(
    histories: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` catalog products in `stockout_histories` by stockout days, with their `planned_loss`."""
    return top_k(
        histories.join(products, "product_id"), k, [desc("stockout_days"), "product_id"]
    ).select(
        "product_id",
        "place",
        "product_name",
        "category",
        "total_days",
        "stockout_days",
        percent("stockout_days", "total_days").alias("stockout_pct"),
        "avg_inventory",
        cast_money(col("base_demand_daily") * col("unit_price")).alias(
            "daily_revenue_potential"
        ),
        planned_loss().alias("estimated_lost_revenue"),
    )


def estimate_planned_lost_revenue(
    snapshots: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the catalog rows of products with stockouts, adding stockout_days and planned_loss."""
    return (
        count_product_stockout_days(snapshots)
        .join(products, "product_id")
        .withColumn("planned_loss", planned_loss())
    )


def estimate_observed_lost_revenue(
    snapshots: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each product's planned_loss and an observed_loss that assumes one average sale lost per stockout day."""
    avg_sale_units = sales.groupBy("product_id").agg(
        mean("units_sold").alias("avg_units_per_sale")
    )
    observed_loss = col("stockout_days") * col("avg_units_per_sale") * col("unit_price")
    return (
        estimate_planned_lost_revenue(snapshots, products)
        .join(avg_sale_units, "product_id", "left")
        .withColumn("observed_loss", observed_loss)
        .select(
            "product_id",
            "stockout_days",
            "planned_loss",
            "avg_units_per_sale",
            "observed_loss",
        )
    )


def lost_revenue_by_warehouse(
    snapshots: DataFrame, positions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute stockout days and two lost revenue estimates per warehouse, for catalog products only.

    planned_loss sums to the overall lost revenue KPI. weighted_loss allocates each product's demand across
    warehouses by demand_weight; positions without a weight contribute nothing.
    """
    stockout_counts = (
        snapshots.filter(is_stockout())
        .groupBy(*POSITION_KEY)
        .agg(count("*").alias("stockout_days"))
    )
    weights = positions.filter(col("demand_weight") > 0)
    weighted_products = products.join(
        weights.groupBy("product_id").agg(F.sum("demand_weight").alias("total_weight")),
        "product_id",
        "left",
    )
    return (
        salted_join(stockout_counts, weighted_products, ["product_id"], "warehouse_id")
        .dropna(subset="unit_price")
        .join(weights, POSITION_KEY, "left")
        .groupBy("warehouse_id")
        .agg(
            F.sum("stockout_days").alias("stockout_days"),
            cast_money(F.sum(planned_loss())).alias("planned_loss"),
            total(planned_loss() * ratio("demand_weight", "total_weight")).alias(
                "weighted_loss"
            ),
        )
    )


def stockout_spells(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Find runs of consecutive stockout days per position, with the demand recorded during each run.

    A missing day or a null stockout flag ends a run.
    """
    stockouts = snapshots.filter(is_stockout()).select(*SNAPSHOT_KEY, "stockout")
    demand = sales.select(
        col("sale_date").alias("snapshot_date"),
        *POSITION_KEY,
        "units_sold",
        to_hundredths("revenue").alias("cents"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*POSITION_KEY).orderBy("snapshot_date")
    )
    return (
        aggregate_by_day(
            union_by_name([stockouts, demand]),
            POSITION_KEY,
            "snapshot_date",
            stockout=F.max,
            units_sold=F.sum,
            cents=F.sum,
        )
        .filter(is_stockout())
        # Gaps and islands: the date minus the row number is constant within a run.
        .withColumn("run", date_sub("snapshot_date", row_number))
        .groupBy(*POSITION_KEY, "run")
        .agg(
            F.min("snapshot_date").alias("spell_start"),
            F.max("snapshot_date").alias("spell_end"),
            count("*").cast("int").alias("spell_days"),
            total("units_sold").alias("demand_units"),
            from_hundredths(total("cents")).alias("demand_revenue"),
        )
        .drop("run")
    )


def compute_inventory_turnover(
    snapshots: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute average total stock across warehouses, working capital and turnover per product and year."""
    avg_stock = (
        aggregate_by_day(
            get_stock_counts(snapshots),
            ["product_id"],
            "snapshot_date",
            units_on_hand=F.sum,
        )
        .groupBy("product_id", year("snapshot_date").alias("stock_year"))
        .agg(mean("units_on_hand").alias("avg_stock_units"))
    )
    annual_cogs = sales.groupBy(
        "product_id", year("sale_date").alias("stock_year")
    ).agg(F.sum("cost_of_goods").alias("cost_of_goods"))
    working_capital = col("avg_stock_units") * col("unit_cost")
    cost_of_goods = cast_money(coalesce("cost_of_goods", lit(0)))
    return (
        inner_join_dimension(avg_stock, products, "product_id", "unit_cost")
        .join(annual_cogs, ["product_id", "stock_year"], "left")
        .select(
            "product_id",
            "stock_year",
            "avg_stock_units",
            working_capital.alias("working_capital"),
            cost_of_goods.alias("cost_of_goods"),
            when(working_capital > 0, ratio(cost_of_goods, working_capital)).alias(
                "turnover"
            ),
        )
    )


def warehouse_utilization(
    snapshots: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compare each warehouse's daily stock with its unit, value and weight limits.

    Null and negative stock counts are treated as 0. Unknown products count toward units but not value or weight.
    """
    counts = snapshots.withColumn("units", greatest("units_on_hand", lit(0)))
    unit_measures = [
        to_hundredths(name).alias(name) for name in ("unit_cost", "weight_kg")
    ]
    blocks = left_join_dimension(
        pack_days(counts, POSITION_KEY, "snapshot_date", units=F.max),
        products,
        "product_id",
        *unit_measures,
    )
    stock_measures = {
        "stock_value": col("units") * col("unit_cost"),
        "stock_weight_kg": col("units") * col("weight_kg"),
    }
    stock = unpack_days(blocks.fillna(0), "snapshot_date", "units").withColumns(
        stock_measures
    )
    daily_totals = aggregate_by_day(
        stock,
        ["warehouse_id"],
        "snapshot_date",
        units=F.sum,
        **dict.fromkeys(stock_measures, F.sum),
    ).select(
        "warehouse_id",
        "snapshot_date",
        "units",
        *[from_hundredths(name).alias(name) for name in stock_measures],
    )
    units = col("units")
    max_units = col("max_units")
    return daily_totals.join(warehouses, "warehouse_id").select(
        *daily_totals.columns,
        percent(units, max_units).alias("utilization_pct"),
        (units * 100 > col("utilization_target_pct") * max_units).alias("above_target"),
        over_capacity().alias("over_capacity"),
    )
