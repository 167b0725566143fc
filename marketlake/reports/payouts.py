"""Allocation of order payments to sellers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    desc,
    greatest,
    lit,
    pmod,
    when,
)

from marketlake.functions.numbers import MONEY_TOTAL_TYPE, amount_charged, sum_or_zero
from marketlake.operators.frames import union_all
from marketlake.operators.running import (
    WindowEvaluator,
    group_sum,
    apply_per_group,
    running_count,
)
from marketlake.plans.by_order import distinct_items, distinct_payments
from marketlake.sources.market import read_market


def payment_allocation(spark: SparkSession, location: str) -> DataFrame:
    """Allocate each order's payments to its sellers in proportion to the amount due, to the cent.

    Uses the largest remainder method: shares are rounded down and leftover cents go to the sellers with
    the largest remainders, so each order reconciles exactly. If nothing is due, the payment is split equally.
    """
    market = read_market(spark, location)
    amounts_due = (
        distinct_items(market, "seller_id", "price", "freight_value")
        .groupBy("order_id", "seller_id")
        .agg(sum_or_zero(amount_charged()).alias("seller_due"))
    )
    payments = distinct_payments(market, "payment_value")
    amounts_paid = payments.groupBy("order_id").agg(
        sum_or_zero("payment_value").alias("paid")
    )
    return apply_per_group(
        union_all([amounts_due, amounts_paid]), ["order_id"], _allocate_payments
    )


def _allocate_payments(ledger: DataFrame, running: WindowEvaluator) -> DataFrame:
    """Allocate payments from a `ledger` with one row per order and seller, plus one `paid` total row per order."""
    is_seller = col("seller_due").isNotNull()
    due_cents = greatest(_to_cents("seller_due"), lit(0))
    sellers = running(
        ledger,
        ["seller_id"],
        order_paid=group_sum("paid"),
        order_cents=group_sum(due_cents),
        sellers=group_sum(is_seller.cast("int")),
    ).filter(is_seller & col("order_paid").isNotNull())

    has_amount_due = col("order_cents") > 0
    paid_cents = _to_cents("order_paid")
    numerator = _to_wide_decimal(paid_cents) * _to_wide_decimal(
        when(has_amount_due, due_cents).otherwise(1)
    )
    total_weight = _to_wide_decimal(
        when(has_amount_due, col("order_cents")).otherwise(col("sellers"))
    )
    remainder = pmod(numerator, total_weight)
    shares = sellers.withColumns(
        {
            "lost": remainder,
            "cents": call_function("div", numerator - remainder, total_weight),
        }
    )

    by_remainder_desc = [desc("lost"), asc_nulls_last("seller_id")]
    ranked = running(
        shares, by_remainder_desc, place=running_count(), handed_out=group_sum("cents")
    )
    cents = col("cents") + (col("place") <= paid_cents - col("handed_out")).cast("long")
    allocated = (
        (_to_wide_decimal(cents) / 100).cast(MONEY_TOTAL_TYPE).alias("allocated")
    )
    return ranked.select(
        "order_id",
        "seller_id",
        "seller_due",
        col("order_paid").cast(MONEY_TOTAL_TYPE),
        allocated,
    )


def _to_cents(column: str) -> Column:
    return (col(column).cast(MONEY_TOTAL_TYPE) * 100).cast("long")


def _to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a decimal type wide enough to multiply without overflow."""
    return value.cast("decimal(19,0)")
