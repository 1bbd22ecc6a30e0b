"""Keyed, versioned customer-data tables on Spark: loads, upserts, snapshots,
change feeds, streaming ingestion, audiences, reports, exports and generation."""

JOBS = {
    "reports": ["event_report", "event_report_order_window", "event_report_preview", "event_report_result",
                "event_report_on_snapshot", "tag_report", "tag_report_result", "tag_report_on_snapshot",
                "tag_distribution_all_traits", "enrich_events", "profiles_with_trait", "trait_audience",
                "audience_events"],
    "loads": ["load_profiles", "load_events", "load_identities", "load_trait", "load_tags", "register_tables",
              "profile_lineage", "event_lineage", "tag_lineage"],
    "merges": ["latest_profiles", "latest_events", "latest_identities", "latest_tag_changes", "upsert_profiles",
               "upsert_events", "upsert_tags", "add_event_type", "profile_snapshot", "compact_event_changes",
               "retain_profile_versions", "overlapping_event_writes", "bulk_duplicate_keys", "new_profile_keys",
               "stale_profile_changes", "pending_profile_changes", "change_batch_sizes", "event_partition_check",
               "event_snapshot", "tag_snapshot"],
    "profiles": ["profile_overview", "resolve_identities", "campaign_contacts", "purge_inactive_profiles"],
    "sales": ["daily_sales_report", "build_order_trait", "event_sessions"],
    "marketing": ["score_buyers", "attribute_orders", "conversion_funnel"],
    "exports": ["sync_tag_cells", "export_trait_cells", "export_tag_value_cells", "audience_cells_export"],
}


def job(name: str):
    """The job function called ``name`` (it takes ``(spark, data_dir, **params)``)."""
    import importlib
    for module, names in JOBS.items():
        if name in names:
            return getattr(importlib.import_module(f"cdplake.plans.{module}"), name)
    raise KeyError(f"no job named {name!r}")
