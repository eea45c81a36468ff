"""Plans for an order-management schema: customers, suppliers, orders, line items and events."""

from __future__ import annotations

from lakecull.functions.times import TimestampLike, timestamp_sql
from lakecull.plans.model import Hop, KeySet, Plan, Rule


def build_order_window_plan(
    nation_key: int, after: TimestampLike, before: TimestampLike
) -> Plan:
    """Build a plan that deletes a nation's customer orders and their line items between two timestamps (exclusive)."""
    window_condition = f"o_orderdate > {timestamp_sql(after)} AND o_orderdate < {timestamp_sql(before)}"
    return Plan(
        {
            "customer": KeySet(
                Hop("customer", "c_custkey", where=f"c_nationkey = {nation_key:d}")
            ),
            "order": KeySet(
                Hop(
                    "orders",
                    "o_orderkey",
                    via="o_custkey",
                    among="customer",
                    where=window_condition,
                )
            ),
        },
        (
            Rule("lineitem", "l_orderkey", "order"),
            Rule("orders", "o_orderkey", "order"),
        ),
    )


def build_low_balance_plan(customer_below: float, supplier_below: float) -> Plan:
    """Build a plan that deletes customers and suppliers below a balance limit, with their events, orders and line items.

    Orders are deleted before their line items, so those line items are only found in snapshot mode.
    """
    return Plan(
        {
            "customer": KeySet(
                Hop(
                    "customer",
                    "c_custkey",
                    where=f"c_acctbal < {float(customer_below)}",
                ),
                fixed=True,
            ),
            "supplier": KeySet(
                Hop(
                    "supplier",
                    "s_suppkey",
                    where=f"s_acctbal < {float(supplier_below)}",
                ),
                fixed=True,
            ),
            "order": KeySet(
                Hop("orders", "o_orderkey", via="o_custkey", among="customer")
            ),
        },
        (
            Rule("events", "user_id", "customer"),
            Rule("orders", "o_custkey", "customer"),
            Rule("lineitem", "l_orderkey", "order"),
            Rule("lineitem", "l_suppkey", "supplier"),
            Rule("customer", "c_custkey", "customer"),
            Rule("supplier", "s_suppkey", "supplier"),
        ),
    )
