"""Reference SQL by result name.

Each entry is DuckDB SQL over the input tables registered as views under
their table names, stating what the job of the same name returns.  The
tests run both and compare the rows.  Results that are approximate by
design (distinct-count sketches, quantiles) have no entry; their tests
check the allowed error against exact counts instead.
"""

from __future__ import annotations

from adledger.plans import (ad_names, attribution, checks, export, facebook, fetch_log, google, ledger, manager_spend,
                            payback, retention, snapchat, stored, unified)

SQL_BY_RESULT: dict[str, str] = {
    "facebook_name_history": ad_names.NAME_HISTORY_SQL,
    "google_manager_spend": manager_spend.MANAGER_SPEND_SQL,
    "report_fetch_gaps": fetch_log.FETCH_GAPS_SQL,
    "complete_ad_ledger": ledger.COMPLETE_LEDGER_SQL,
    "campaign_payback": payback.CAMPAIGN_PAYBACK_SQL,
    "unified_cost_balance": checks.UNIFIED_COST_BALANCE_SQL,
    "platform_label_conflicts": checks.PLATFORM_LABEL_CONFLICTS_SQL,
    "attribution_ads_load": attribution.ATTRIBUTION_ADS_SQL,
    "attribution_rollup_day_ad": attribution.ROLLUP_DAY_AD_SQL,
    "attribution_rollup_day_campaign": attribution.ROLLUP_DAY_CAMPAIGN_SQL,
    "top_campaigns_by_installs": attribution.TOP_CAMPAIGNS_SQL,
    "attribution_restatement_drift": attribution.RESTATEMENT_DRIFT_SQL,
    "retention_load": retention.RETENTION_ROWS_SQL,
    "retention_rates": retention.RETENTION_RATES_SQL,
    "retention_summary": retention.RETENTION_SUMMARY_SQL,
    "retention_cohort_backfill": retention.COHORT_BACKFILL_SQL,
    "google_cost_daily": google.GOOGLE_COST_SQL,
    "google_conversions_daily": google.CONVERSION_ROWS_SQL,
    "google_budget_utilization": google.BUDGET_UTILIZATION_SQL,
    "google_report_rejects": google.REPORT_REJECTS_SQL,
    "google_conversion_coverage": google.CONVERSION_COVERAGE_SQL,
    "snapchat_stats_errors": snapchat.STATS_ERRORS_SQL,
    "google_account_dedupe": google.ACCOUNT_DEDUPE_SQL,
    "google_account_roots": google.ACCOUNT_ROOTS_SQL,
    "google_client_accounts": google.CLIENT_ACCOUNTS_SQL,
    "google_account_adjacency": google.ACCOUNT_ADJACENCY_SQL,
    "google_account_hierarchy": google.ACCOUNT_HIERARCHY_SQL,
    "facebook_daily": facebook.FACEBOOK_DAILY_SQL,
    "facebook_rejected_campaigns": facebook.REJECTED_CAMPAIGNS_SQL,
    "facebook_ad_dim": facebook.AD_DIMENSION_SQL,
    "active_facebook_accounts": facebook.ACTIVE_ACCOUNTS_SQL,
    "snapchat_campaign_dim": snapchat.CAMPAIGN_DIMENSION_SQL,
    "snapchat_daily": snapchat.SNAPCHAT_DAILY_SQL,
    "snapchat_day_bounds": snapchat.DAY_BOUNDS_SQL,
    "snapchat_tsv_export": export.SNAPCHAT_EXPORT_SQL,
    "unified_ad_performance": unified.UNIFIED_FACT_SQL,
    "unified_spend_by_code": unified.SPEND_BY_CODE_SQL,
    "cost_per_install_daily": unified.COST_PER_INSTALL_SQL,
    "attribution_reconciliation": unified.RECONCILIATION_SQL,
    "campaign_roas": unified.ROAS_SQL,
    "spend_pacing_mtd": unified.SPEND_PACING_SQL,
    "install_discrepancy_daily": unified.INSTALL_DISCREPANCY_SQL,
    "account_code_conflicts": unified.CODE_CONFLICTS_SQL,
    "report_delivery": unified.REPORT_DELIVERY_SQL,
    "latest_fetch_per_scope": fetch_log.LATEST_PER_SCOPE_SQL,
    "fetch_health_daily": fetch_log.FETCH_HEALTH_SQL,
    "fetch_failure_recovery": fetch_log.FAILURE_RECOVERY_SQL,
    "raw_report_landing": fetch_log.LANDED_COUNTS_SQL,
    "pending_report_requests": fetch_log.PENDING_REQUESTS_SQL,
}

# The job of each result, taking (spark, data_dir).
JOBS = {
    "facebook_name_history": ad_names.facebook_name_history,
    "google_manager_spend": manager_spend.google_manager_spend,
    "report_fetch_gaps": fetch_log.report_fetch_gaps,
    "complete_ad_ledger": ledger.complete_ad_ledger,
    "campaign_payback": payback.campaign_payback,
    "unified_cost_balance": checks.unified_cost_balance,
    "platform_label_conflicts": checks.platform_label_conflicts,
    "attribution_ads_load": stored.attribution_ads,
    "attribution_rollup_day_ad": stored.attribution_by_ad,
    "attribution_rollup_day_campaign": stored.attribution_by_campaign,
    "top_campaigns_by_installs": attribution.top_campaigns_by_installs,
    "attribution_restatement_drift": attribution.attribution_restatement_drift,
    "retention_load": stored.retention_detail,
    "retention_rates": retention.retention_rates,
    "retention_summary": stored.retention_summary,
    "retention_cohort_backfill": stored.retention_backfill,
    "google_cost_daily": stored.google_cost,
    "google_conversions_daily": stored.google_conversions,
    "google_budget_utilization": google.google_budget_utilization,
    "google_report_rejects": google.google_report_rejects,
    "google_conversion_coverage": google.google_conversion_coverage,
    "snapchat_stats_errors": snapchat.snapchat_stats_errors,
    "google_account_dedupe": google.google_account_dedupe,
    "google_account_roots": google.google_account_roots,
    "google_client_accounts": google.google_client_accounts,
    "google_account_adjacency": google.google_account_adjacency,
    "google_account_hierarchy": google.google_account_hierarchy,
    "facebook_daily": stored.facebook_ads,
    "facebook_rejected_campaigns": facebook.facebook_rejected_campaigns,
    "facebook_ad_dim": facebook.facebook_ad_dim,
    "active_facebook_accounts": facebook.active_facebook_accounts,
    "snapchat_campaign_dim": snapchat.snapchat_campaign_dim,
    "snapchat_daily": stored.snapchat_days,
    "snapchat_day_bounds": snapchat.snapchat_day_bounds,
    "snapchat_tsv_export": export.snapchat_tsv_export,
    "unified_ad_performance": stored.unified_fact,
    "unified_spend_by_code": unified.unified_spend_by_code,
    "cost_per_install_daily": unified.cost_per_install_daily,
    "attribution_reconciliation": unified.attribution_reconciliation,
    "campaign_roas": unified.campaign_roas,
    "spend_pacing_mtd": unified.spend_pacing_mtd,
    "install_discrepancy_daily": unified.install_discrepancy_daily,
    "account_code_conflicts": unified.account_code_conflicts,
    "report_delivery": unified.report_delivery,
    "latest_fetch_per_scope": fetch_log.latest_fetch_per_scope,
    "fetch_health_daily": fetch_log.fetch_health_daily,
    "fetch_failure_recovery": fetch_log.fetch_failure_recovery,
    "raw_report_landing": stored.landed_reports,
    "pending_report_requests": fetch_log.pending_report_requests,
}
