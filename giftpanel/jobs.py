"""Job registry. Each job takes ``(spark, data_dir)`` plus any optional parameters and returns a DataFrame."""

from giftpanel.plans.amendments.history import record_history
from giftpanel.plans.amendments.incremental import panel_incremental_refresh
from giftpanel.plans.amendments.merge import amendments_merge, panel_refresh_diff
from giftpanel.plans.contributors.large_givers import (
    contributor_limit_check,
    giving_concentration,
    top_contributors,
)
from giftpanel.plans.contributors.loyalty import (
    contributor_retention,
    monthly_giving_runs,
    party_switching,
)
from giftpanel.plans.contributors.networks import (
    contributor_linkage,
    linked_limit_check,
    recipient_overlap,
)
from giftpanel.plans.ingest.changes import download_changes
from giftpanel.plans.ingest.extracts import csv_ingest, csv_validation
from giftpanel.plans.models.effects import panel_effects
from giftpanel.plans.models.forecast import district_forecast
from giftpanel.plans.models.leads import unusual_giving_scores
from giftpanel.plans.models.projection import year_end_projection
from giftpanel.plans.models.provinces import province_imputation
from giftpanel.plans.models.returning import contributor_return_model
from giftpanel.plans.models.segments import district_segments
from giftpanel.plans.population.consistency import (
    population_grain_check,
    population_total_check,
)
from giftpanel.plans.population.revisions import estimates_upsert
from giftpanel.plans.population.towns import (
    estimate_gap_fill,
    town_population,
    town_recode,
)
from giftpanel.plans.quality.amounts import (
    amount_outliers,
    duplicate_records,
    unbacked_refunds,
)
from giftpanel.plans.quality.faults import join_loss_audit, record_quarantine
from giftpanel.plans.quality.spellings import (
    district_spellings,
    province_repair,
    repaired_panel,
)
from giftpanel.plans.quality.tables import profile_curated, profile_raw, table_checks
from giftpanel.plans.quality.timeliness import party_trend_vintages, reporting_lag
from giftpanel.plans.refresh.curation import register_curation
from giftpanel.plans.refresh.detail import clean_records
from giftpanel.plans.refresh.handoff import (
    contributions_load,
    contributions_transform,
    panel_sorted_export,
    population_load,
    population_transform,
)
from giftpanel.plans.refresh.restart import refresh_restart
from giftpanel.plans.reports.analysts import analyst_sql
from giftpanel.plans.reports.districts import district_outside_money
from giftpanel.plans.reports.parties import (
    contribution_size_bands,
    district_leaders,
    party_daily_pace,
    party_share_growth,
)
from giftpanel.plans.reports.per_resident import (
    per_resident_by_month,
    per_resident_by_province,
    per_resident_by_town,
    per_resident_trend,
)
from giftpanel.plans.reports.recipients import recipient_directory
from giftpanel.plans.reports.standard import (
    party_trend,
    per_capita_by_province,
    per_capita_trend,
    top_districts,
)
from giftpanel.plans.reports.subtotals import panel_cube, party_province_crosstab
from giftpanel.plans.summaries.sampling import audit_sample
from giftpanel.plans.summaries.sketches import (
    approx_amount_quantiles,
    approx_contributor_counts,
    frequent_values,
)
from giftpanel.streaming.aggregates import (
    stream_panel,
    stream_per_resident,
    stream_town_population,
    stream_weekly_checks,
)
from giftpanel.streaming.records import (
    stream_amended_trend,
    stream_archive_ingest,
    stream_dedup,
)

__all__ = [
    "contributions_transform",
    "population_transform",
    "contributions_load",
    "population_load",
    "panel_sorted_export",
    "refresh_restart",
    "clean_records",
    "register_curation",
    # Reports
    "party_trend",
    "top_districts",
    "per_capita_by_province",
    "per_capita_trend",
    "per_resident_by_province",
    "per_resident_trend",
    "per_resident_by_town",
    "per_resident_by_month",
    "analyst_sql",
    "panel_cube",
    "party_province_crosstab",
    "party_share_growth",
    "district_leaders",
    "party_daily_pace",
    "contribution_size_bands",
    "district_outside_money",
    "recipient_directory",
    "download_changes",
    "csv_validation",
    "csv_ingest",
    # Data quality
    "table_checks",
    "profile_raw",
    "profile_curated",
    "record_quarantine",
    "join_loss_audit",
    "province_repair",
    "district_spellings",
    "repaired_panel",
    "duplicate_records",
    "amount_outliers",
    "unbacked_refunds",
    "reporting_lag",
    "party_trend_vintages",
    # Population series
    "town_recode",
    "town_population",
    "estimate_gap_fill",
    "population_grain_check",
    "population_total_check",
    "estimates_upsert",
    # Amendments
    "amendments_merge",
    "panel_refresh_diff",
    "panel_incremental_refresh",
    "record_history",
    # Contributors
    "top_contributors",
    "contributor_limit_check",
    "giving_concentration",
    "contributor_retention",
    "party_switching",
    "monthly_giving_runs",
    "contributor_linkage",
    "linked_limit_check",
    "recipient_overlap",
    # Sketches and samples
    "approx_contributor_counts",
    "approx_amount_quantiles",
    "frequent_values",
    "audit_sample",
    # Models
    "panel_effects",
    "province_imputation",
    "district_forecast",
    "year_end_projection",
    "contributor_return_model",
    "district_segments",
    "unusual_giving_scores",
    # Streaming
    "stream_panel",
    "stream_per_resident",
    "stream_town_population",
    "stream_weekly_checks",
    "stream_dedup",
    "stream_amended_trend",
    "stream_archive_ingest",
]
