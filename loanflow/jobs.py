"""Every runnable job by name, for the command line (``python -m loanflow``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import flow, intake, landings, periods, salvage, streams, topic
from .plans.lake import history, linkage, models, quality, records, sketches, totals, versions

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = {
    "lake totals": (totals, ["state_loan_totals", "preview_state_metrics", "state_totals_by_run",
                             "program_totals_by_state",
                             "national_program_totals", "school_type_totals_by_state", "school_totals",
                             "top_schools_per_state", "state_share_of_national",
                             "average_loan_size_by_program_state", "disbursement_gap_by_state",
                             "state_outlier_schools", "state_program_rollup"]),
    "lake quality": (quality, ["column_quality_profile", "invalid_record_quarantine", "state_code_variants",
                               "school_name_variants", "ingestion_lag_by_day", "loan_amount_histogram"]),
    "lake records": (records, ["loan_amount_percentiles_by_program", "duplicate_lake_records",
                               "dedupe_lake_records", "upsert_school_snapshot", "lake_version_diff",
                               "reload_serving_table"]),
    "lake history": (history, ["school_identity_history", "merge_into_school_snapshot", "refresh_state_metrics",
                               "preview_rows"]),
    "lake versions": (versions, ["compact_lake_by_month", "repair_missing_states", "export_legacy_names"]),
    "sketches": (sketches, ["approx_distinct_schools_by_state", "approx_loan_amount_percentiles",
                            "heavy_hitter_states", "sample_schools_by_state"]),
    "linkage": (linkage, ["school_entity_resolution", "near_duplicate_school_names"]),
    "models": (models, ["school_type_classifier", "disbursement_amount_regression",
                        "school_program_mix_clusters", "record_anomaly_scores"]),
    "topic": (topic, ["parse_message_payloads", "quarantine_bad_messages", "duplicate_payloads",
                      "partition_offset_gaps", "message_size_profile", "late_messages", "messages_per_hour",
                      "message_field_profile"]),
    "intake": (intake, ["select_workbook_files", "reject_unreadable_files", "file_intake_report",
                        "flatten_sheet_headers", "standardize_column_names", "sheet_layout_catalog",
                        "header_label_frequency", "parse_measure_cells", "normalize_identity_cells",
                        "number_rows_in_file_order", "reconcile_sheet_footer_totals", "union_workbooks_by_name",
                        "clean_workbooks", "count_rows_by_stage", "award_period_state_totals",
                        "cleaning_manifest"]),
    "salvage": (salvage, ["salvage_rejected_messages"]),
    "landings": (landings, ["incremental_workbook_intake"]),
    "periods": (periods, ["school_year_over_year", "schools_reported_twice", "settle_period_figures",
                          "school_reporting_gaps", "ffel_direct_split"]),
    "streams": (streams, ["stream_messages_to_lake", "replay_topic_to_new_version", "archive_raw_messages",
                          "preview_raw_messages", "stream_messages_to_serving_table", "count_micro_batches",
                          "stream_running_state_totals", "stream_hourly_message_counts",
                          "stream_dedupe_records", "stream_school_snapshot_upsert"]),
    "flow": (flow, ["publish_loan_messages", "workbooks_to_state_totals"]),
}

JOBS: dict[str, Job] = {name: getattr(module, name) for module, names in _MODULES.values() for name in names}
GROUPS: dict[str, list[str]] = {group: names for group, (_, names) in _MODULES.items()}
