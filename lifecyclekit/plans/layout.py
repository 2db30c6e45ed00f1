"""Layout of the printed monthly report, as data.

The display texts below are the report's fixed row labels, in print order:
one section header, then each metric with its ``  Growth`` and ``  %share``
rows (both indented by two spaces). ``None`` marks a section header. The
first label carries the currency, filled in from the configuration.
"""

from __future__ import annotations

GROWTH = "  Growth"
SHARE = "  %share"

# (display text, monthly_metrics column); column None = section header.
METRIC_LAYOUT: list[tuple[str, str | None]] = [
    ("Global Calculations", None),
    ("Gross Sales ({currency})", "gross_sales"),
    (GROWTH, "gross_sales_mom"),
    ("Revenue from New Customers", "rev_new_all"),
    (GROWTH, "rev_new_all_mom"),
    (SHARE, "rev_new_all_pct"),
    ("Revenue from Existing Customers", "rev_existing_all"),
    (GROWTH, "rev_existing_all_mom"),
    (SHARE, "rev_existing_all_pct"),
    ("Revenue from New Customers Same Month", "rev_new_same_month"),
    (GROWTH, "rev_new_same_month_mom"),
    (SHARE, "rev_new_same_month_pct"),
    ("Revenue from New Customers Prev Month", "rev_new_prev_month"),
    (GROWTH, "rev_new_prev_month_mom"),
    (SHARE, "rev_new_prev_month_pct"),
    ("Revenue from Existing Retained Customers", "rev_existing_retained"),
    (GROWTH, "rev_existing_retained_mom"),
    (SHARE, "rev_existing_retained_pct"),
    ("Revenue from Existing Reactivated Customers", "rev_existing_reactivated"),
    (GROWTH, "rev_existing_reactivated_mom"),
    (SHARE, "rev_existing_reactivated_pct"),
    ("Users", None),
    ("Total New Signups", "total_new_signups"),
    (GROWTH, "total_new_signups_mom"),
    ("Total New Customers Same Month", "cust_new_same_month"),
    (GROWTH, "cust_new_same_month_mom"),
    (SHARE, "cust_new_same_month_pct"),
    ("Total New Customers Prev Month", "cust_new_prev_month"),
    (GROWTH, "cust_new_prev_month_mom"),
    (SHARE, "cust_new_prev_month_pct"),
    ("Activation Rate", "activation_rate"),
    ("Harvesting Activation Rate", "harvesting_activation_rate"),
    ("New User Share", "new_user_share"),
    ("Total Existing Customers", "cust_existing_all"),
    (GROWTH, "cust_existing_all_mom"),
    (SHARE, "cust_existing_all_pct"),
    ("Total Existing Retained Customers", "cust_existing_retained"),
    (GROWTH, "cust_existing_retained_mom"),
    (SHARE, "cust_existing_retained_pct"),
    ("Total Existing Reactivated Customers", "cust_existing_reactivated"),
    (GROWTH, "cust_existing_reactivated_mom"),
    (SHARE, "cust_existing_reactivated_pct"),
    ("Retention Rate", "retention_rate"),
    ("Reactivation Rate", "reactivation_rate"),
    ("Transactions", None),
    ("Total Transactions", "txn_total"),
    (GROWTH, "txn_total_mom"),
    ("Total Transactions New Customers", "txn_new_all"),
    (GROWTH, "txn_new_all_mom"),
    (SHARE, "txn_new_all_pct"),
    ("Total Transactions New Customers Same Month", "txn_new_same_month"),
    (GROWTH, "txn_new_same_month_mom"),
    (SHARE, "txn_new_same_month_pct"),
    ("Total Transactions New Customers Prev Month", "txn_new_prev_month"),
    (GROWTH, "txn_new_prev_month_mom"),
    (SHARE, "txn_new_prev_month_pct"),
    ("Total Transactions Harvested New Customers", "txn_harvested_new"),
    (GROWTH, "txn_harvested_new_mom"),
    (SHARE, "txn_harvested_new_pct"),
    ("Total Transactions Existing Customers", "txn_existing_all"),
    (GROWTH, "txn_existing_all_mom"),
    (SHARE, "txn_existing_all_pct"),
    ("Total Transactions Existing Retained", "txn_existing_retained"),
    (GROWTH, "txn_existing_retained_mom"),
    (SHARE, "txn_existing_retained_pct"),
    ("Total Transactions Existing Reactivated", "txn_existing_reactivated"),
    (GROWTH, "txn_existing_reactivated_mom"),
    (SHARE, "txn_existing_reactivated_pct"),
    ("Unit Metrics", None),
    ("TPC New Customers Blended", "tpc_new_all"),
    ("TPC New Customers Same Month", "tpc_new_same_month"),
    ("TPC New Customers Prev Month", "tpc_new_prev_month"),
    ("TPC Existing Customers Blended", "tpc_existing_all"),
    ("TPC Existing Retained Customers", "tpc_existing_retained"),
    ("TPC Existing Reactivated Customers", "tpc_existing_reactivated"),
    ("RPU New Customers Blended", "rpu_new_all"),
    ("RPU New Customers Same Month", "rpu_new_same_month"),
    ("RPU New Customers Prev Month", "rpu_new_prev_month"),
    ("RPU Existing Customers Blended", "rpu_existing_all"),
    ("RPU Existing Retained Customers", "rpu_existing_retained"),
    ("RPU Existing Reactivated Customers", "rpu_existing_reactivated"),
]

# Breakdown sections: (dimension, section header, measure), in print order.
BREAKDOWN_SECTIONS: list[tuple[str, str, str]] = [
    ("platform", "Platform Breakdown - Revenue", "revenue"),
    ("platform", "Platform Breakdown - Transactions", "transactions"),
    ("platform", "Platform Breakdown - Users", "customers"),
    ("category", "Category Breakdown - Revenue", "revenue"),
    ("category", "Category Breakdown - Transactions", "transactions"),
    ("category", "Category Breakdown - Users", "customers"),
]

# Rows printed under each breakdown label: (display text or None for the label itself, column suffix).
BREAKDOWN_LINES: list[tuple[str | None, str]] = [(None, ""), (GROWTH, "_mom"), (SHARE, "_share")]
