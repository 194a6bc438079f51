"""DuckDB SQL fragments shared by multiple queries."""

HISTORY_DAYS_SQL = "SELECT DATE '2023-01-01' + range::INT AS day FROM range(731)"


def half_even_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division with half-even rounding, avoiding floating-point arithmetic."""
    numerator = f"abs(({dividend})::HUGEINT)"
    denominator = f"abs(({divisor})::HUGEINT)"
    rounded = f"(2 * {numerator} + {denominator}) // (2 * {denominator}) - (2 * {numerator} % (4 * {denominator}) = {denominator})::INT"
    return f"(sign({dividend}) * sign({divisor}) * ({rounded}))::BIGINT"


def cents_sql(amount: str) -> str:
    """Build SQL that rounds an exact amount with up to eight decimal places to cents, using half-even rounding."""
    return f"({half_even_sql(f'({amount})::DECIMAL(38, 8) * 100000000', '1000000')} * 0.01)::DECIMAL(18, 2)"


def reorder_point_sql(cover_days: str) -> str:
    """Build SQL for a product's reorder point, given the number of days of cover."""
    scaled_units = f"reorder_point_multiplier::DECIMAL(38, 6) * 1000000 * base_demand_daily * {cover_days}"
    return half_even_sql(scaled_units, "1000000")


def build_landed_cost_sql(order_lines_sql: str) -> str:
    """Build SQL that adds landed cost columns to order lines already joined to their product and supplier."""
    return f"""
    SELECT * REPLACE ({cents_sql("net_cost")} AS unit_cost), {cents_sql("net_cost * units_ordered")} AS total_cost,
           {cents_sql("freight")} AS shipping_cost,
           {cents_sql("net_cost * units_ordered + freight")} AS total_cost_with_shipping
    FROM (
        SELECT *, units_ordered >= volume_discount_threshold_units AS volume_discount_applied,
               unit_cost::DECIMAL(38, 2) * (1 - volume_discount_applied::INT * volume_discount_pct) AS net_cost,
               weight_kg::DECIMAL(38, 2) * units_ordered * shipping_cost_per_kg AS freight
        FROM ({order_lines_sql})
    )
    """
