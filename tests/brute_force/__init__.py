"""Row-by-row Python reference implementations of plans that SQL cannot express. They share no logic with the library."""

from tests.brute_force import files, ingest, pages, registers

REFERENCE_IMPLEMENTATIONS = {
    "extract_listings": pages.extract_listings,
    "link_detail_pages": pages.link_detail_pages,
    "page_metadata": pages.page_metadata,
    "plan_page_batches": pages.plan_page_batches,
    "extract_bid_details": pages.extract_bid_details,
    "extract_results": pages.extract_results,
    "map_table_headers": pages.map_table_headers,
    "extract_seller_rows": pages.extract_seller_rows,
    "extract_evaluations": pages.extract_evaluations,
    "recrawl_queue": pages.recrawl_queue,
    "selector_audit": pages.selector_audit,
    "layout_drift": pages.layout_drift,
    "ingest_run_metrics": ingest.ingest_run_metrics,
    "ingest_captured_pages": ingest.ingest_captured_pages,
    "stream_ingest_pages": ingest.stream_ingest_pages,
    "reconcile_ingest_runs": ingest.reconcile_ingest_runs,
    "reprocess_archived_pages": ingest.reprocess_archived_pages,
    "pages_to_reports": ingest.pages_to_reports,
    "read_raw_json_files": files.read_raw_json_files,
    "load_evaluation_records": files.load_evaluation_records,
    "json_schema_drift": files.json_schema_drift,
    "read_cleaned_csv_files": files.read_cleaned_csv_files,
    "append_new_records": files.append_new_records,
    "normalize_raw_files": files.normalize_raw_files,
    "stream_normalize_files": files.stream_normalize_files,
    "publish_from_cleaned_folder": registers.publish_from_cleaned_folder,
    "consolidate_listing_sources": registers.consolidate_listing_sources,
    "build_quote_warehouse": registers.build_quote_warehouse,
    "bid_change_history": registers.bid_change_history,
    "repeat_purchases": registers.repeat_purchases,
}
