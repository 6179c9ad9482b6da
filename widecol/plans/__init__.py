"""End-to-end batch jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` (plus optional parameters) and returns
a DataFrame; ``JOBS`` names them for the command line.
"""

from __future__ import annotations

from widecol.plans import audit, cells, customers, landing, layout, logs, members, mutations, paging, rows, tables

JOBS = {
    "price_band_etl": customers.price_band_etl,
    "customer_log_rejects": customers.customer_log_rejects,
    "customer_code_stats": customers.customer_code_stats,
    "bulk_put": mutations.bulk_put_job,
    "bulk_increment": mutations.bulk_increment_job,
    "bulk_delete": mutations.bulk_delete_job,
    "bulk_get": mutations.bulk_get_job,
    "multi_get": mutations.multi_get_job,
    "put_line_rejects": mutations.put_line_rejects,
    "put_if_exists": mutations.put_if_exists_job,
    "put_changes": mutations.put_changes_job,
    "delete_misses": mutations.delete_misses,
    "delete_cells": mutations.delete_cells_job,
    "retain_versions": mutations.retain_versions_job,
    "delete_by_values": mutations.delete_by_values_job,
    "scan_table": cells.scan_table,
    "scan_range": cells.scan_range_job,
    "get_row": cells.get_row_job,
    "project_columns": cells.project_columns_job,
    "filter_by_value": cells.filter_by_value,
    "filter_by_values": cells.filter_by_values_job,
    "flatten_cells": cells.flatten_cells,
    "hex_columns": cells.hex_columns,
    "latest_versions": cells.latest_versions_job,
    "version_history": cells.version_history,
    "snapshot_table": cells.snapshot_table,
    "invalid_counters": cells.invalid_counters,
    "profile_records": rows.profile_records,
    "account_records": rows.account_records,
    "format_rows": rows.format_rows_job,
    "assemble_rows": rows.assemble_rows_job,
    "first_row": paging.first_row_job,
    "scan_page": paging.scan_page_job,
    "scan_versions_page": paging.scan_versions_page,
    "page_index": paging.page_index_job,
    "page_walk": paging.page_walk_job,
    "search_pages": paging.search_pages,
    "salt_keys": layout.salt_keys,
    "salted_presplit_load": layout.salted_presplit_load,
    "write_presplit": layout.write_presplit,
    "write_ranged": layout.write_ranged,
    "range_balance": layout.range_balance,
    "word_count": logs.word_count,
    "keyword_count": logs.keyword_count,
    "bad_log_lines": logs.bad_log_lines,
    "sanitize_text": logs.sanitize_text,
    "log_level_daily": logs.log_level_daily,
    "error_hosts_top": logs.error_hosts_top,
    "write_text": logs.write_text,
    "approx_distinct_words": logs.approx_distinct_words,
    "approx_top_words": logs.approx_top_words,
    "charset_token_count": landing.charset_token_count,
    "distinct_tokens": landing.distinct_tokens,
    "transcode_text": landing.transcode_text,
    "read_directory": landing.read_directory,
    "pair_lines": landing.pair_lines,
    "parse_quoted": audit.parse_quoted_job,
    "audit_ingest": audit.audit_ingest,
    "audit_rejects": audit.audit_rejects,
    "audit_to_cells": audit.audit_to_cells,
    "fingerprint_columns": audit.fingerprint_columns,
    "normalize_ipv4": audit.normalize_ipv4,
    "normalize_mac": audit.normalize_mac,
    "encrypt_columns": audit.encrypt_columns,
    "reply_threads": audit.reply_threads,
    "batch_rows": members.batch_rows_job,
    "group_concat": members.group_concat_job,
    "reconcile_members": members.reconcile_members_job,
    "table_lifecycle": tables.table_lifecycle,
    "add_family": tables.add_family,
}
