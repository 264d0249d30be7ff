"""Catalogue of the jobs by name, and a command line to run one over a folder of tables.

    python -m parkflow.plans.jobs daily_manifest /data/shop --out /data/reports/daily
"""

from __future__ import annotations

import argparse

from parkflow.plans import audit, entities, events, memberships, park_data, reports, subscriptions, sync

JOBS = {
    "daily_manifest": reports.daily_manifest_job,
    "dining_manifest": reports.dining_manifest_job,
    "weekly_post_visit": reports.weekly_post_visit_job,
    "report_totals": reports.report_totals_job,
    "reportable_lines": reports.reportable_lines_job,
    "visit_dates": reports.visit_dates_job,
    "order_rollup": reports.order_rollup_job,
    "previous_visits": reports.previous_visits_job,
    "write_report_csv": reports.write_report_csv_job,
    "export_batches": entities.export_batches_job,
    "sync_orders": sync.sync_orders_job,
    "acknowledge_changes": sync.acknowledge_changes_job,
    "sync_outcome_log": sync.sync_outcome_log_job,
    "children_of_accepted": sync.children_of_accepted_job,
    "sync_customers": sync.sync_customers_job,
    "sync_catalog": sync.sync_catalog_job,
    "soft_delete_records": sync.soft_delete_records_job,
    "pending_changes": sync.pending_changes_job,
    "split_changes": sync.split_changes_job,
    "require_parent": sync.require_parent_job,
    "changed_attribute_owners": sync.changed_attribute_owners_job,
    "conform_orders": entities.conform_orders_job,
    "conform_order_lines": entities.conform_order_lines_job,
    "conform_customers": entities.conform_customers_job,
    "conform_subscriptions": entities.conform_subscriptions_job,
    "conform_products": entities.conform_products_job,
    "price_list_items": entities.price_list_items_job,
    "pivot_attributes": entities.pivot_attributes_job,
    "customer_ages": entities.customer_ages_job,
    "customer_households": entities.customer_households_job,
    "first_customer_per_email": entities.first_customer_per_email_job,
    "get_or_create_contacts": entities.get_or_create_contacts_job,
    "resolve_references": entities.resolve_references_job,
    "order_addresses": entities.order_addresses_job,
    "order_line_details": entities.order_line_details_job,
    "product_states": entities.product_states_job,
    "publishable_products": entities.publishable_products_job,
    "link_id_lists": entities.link_id_lists_job,
    "reconcile_tag_links": entities.reconcile_tag_links_job,
    "reconcile_category_links": entities.reconcile_category_links_job,
    "reconcile_store_links": entities.reconcile_store_links_job,
    "reconcile_discount_links": entities.reconcile_discount_links_job,
    "discover_categories": entities.discover_categories_job,
    "subscribed_categories": entities.subscribed_categories_job,
    "list_member_export": entities.list_member_export_job,
    "campaign_purchases": entities.campaign_purchases_job,
    "flatten_audit": audit.flatten_audit_job,
    "render_audit_values": audit.render_audit_values_job,
    "incremental_audit_export": audit.incremental_audit_export_job,
    "outbound_filter": events.outbound_filter_job,
    "contact_outbox": events.contact_outbox_job,
    "product_outbox": events.product_outbox_job,
    "stock_outbox": events.stock_outbox_job,
    "message_payloads": events.message_payloads_job,
    "blackout_outbox": events.blackout_outbox_job,
    "price_calendar_outbox": events.price_calendar_outbox_job,
    "subscription_outbox": events.subscription_outbox_job,
    "route_cases": events.route_cases_job,
    "latch_case_sla": events.latch_case_sla_job,
    "case_type_labels": events.case_type_labels_job,
    "knowledge_articles": events.knowledge_articles_job,
    "check_contacts": events.check_contacts_job,
    "check_date_ranges": events.check_date_ranges_job,
    "sync_pending_memberships": memberships.sync_pending_memberships_job,
    "sync_subscriptions": subscriptions.sync_subscriptions_job,
    "sync_park_data": park_data.sync_park_data_job,
    "conform_event_stock": park_data.conform_event_stock_job,
    "conform_price_calendar": park_data.conform_price_calendar_job,
    "conform_blackouts": park_data.conform_blackouts_job,
    "consent_history": events.consent_history_job,
    "record_history": events.record_history_job,
    "publish_products": events.publish_products_job,
    "blackout_calendar_outbox": events.blackout_calendar_outbox_job,
    "case_senders": events.case_senders_job,
    "sync_order_details": sync.sync_order_details_job,
}


def main(argv: list[str] | None = None) -> None:
    from parkflow.session import build_session
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (default: print a sample)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
