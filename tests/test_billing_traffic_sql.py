"""Billing and firewall-counter jobs against their reference SQL.

Each job runs over whole tables of the smallest scale and of the copy with
nulls, repeated rows and repeated keys; DuckDB runs the reference SQL over
the same files and the row multisets must be equal.
"""

import pytest

from gridmart.plans import billing, billing_sql, traffic, traffic_sql
from gridmart.streaming import jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (billing.billing_facts_job, billing_sql.BILLING_FACTS_SQL),
    (billing.billing_load_daily_job, billing_sql.BILLING_LOAD_WITH_DEMAND_SQL),
    (billing.billing_load_month_job, billing_sql.BILLING_LOAD_WITH_DEMAND_SQL),
    (billing.billing_load_accounts_only_job, billing_sql.BILLING_LOAD_BILLS_ONLY_SQL),
    (billing.demand_backfill_job, billing_sql.DEMAND_BACKFILL_SQL),
    (billing.daily_billed_demand_job, billing_sql.DAILY_BILLED_DEMAND_SQL),
    (billing.demand_sums_job, billing_sql.DEMAND_SUMS_SQL),
    (billing.reading_period_days_job, billing_sql.READING_PERIOD_DAYS_SQL),
    (billing.billing_load_audit_job, billing_sql.BILLING_LOAD_AUDIT_SQL),
    (billing.unmatched_invoices_job, billing_sql.UNMATCHED_INVOICES_SQL),
    (billing.unapplied_demand_job, billing_sql.UNAPPLIED_DEMAND_SQL),
    (billing.monthly_billing_summary_job, billing_sql.MONTHLY_BILLING_SUMMARY_SQL),
    (billing.same_day_rebills_job, billing_sql.SAME_DAY_REBILLS_SQL),
    (billing.usage_row_multiplicity_job, billing_sql.USAGE_ROW_MULTIPLICITY_SQL),
    (billing.top_demand_accounts_job, billing_sql.TOP_DEMAND_ACCOUNTS_SQL),
    (billing.monthly_energy_by_rate_job, billing_sql.MONTHLY_ENERGY_BY_RATE_SQL),
    (billing.usage_duplicate_rows_job, billing_sql.USAGE_DUPLICATE_ROWS_SQL),
    (billing.rate_change_drops_job, billing_sql.RATE_CHANGE_DROPS_SQL),
    (traffic.counter_rules_job, traffic_sql.COUNTER_RULES_SQL),
    (traffic.counter_chain_totals_job, traffic_sql.COUNTER_CHAIN_TOTALS_SQL),
    (traffic.traffic_counter_lines_job, traffic_sql.TRAFFIC_COUNTER_LINES_SQL),
    (traffic.traffic_rates_job, traffic_sql.TRAFFIC_RATES_SQL),
    (traffic.pair_traffic_rates_job, traffic_sql.PAIR_TRAFFIC_RATES_SQL),
    (jobs.stream_traffic_counters_job, traffic_sql.TRAFFIC_COUNTER_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), sql, root)
