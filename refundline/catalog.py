"""Catalogue of the jobs by name, for the command line and the test-suite.

Every entry is a function ``(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from refundline.plans import (
    bank, claim_intake, claim_state, fixed_width_intake, intake_day, messages, notices, partners, payments, prices, receipts,
    reference_data, refunds, responses, triage,
)

JOBS = {
    # Parquet claim-file intake
    "parse_feed_file_names": claim_intake.parse_feed_file_names,
    "source_code_lookup": claim_intake.source_code_lookup,
    "claim_control_duplicates": claim_intake.claim_control_duplicates,
    "first_and_rest_by_control": claim_intake.first_and_rest_by_control,
    "special_char_screen": claim_intake.special_char_rows,
    "split_claim_error_codes": claim_intake.claim_error_codes,
    "assign_claim_sequence": claim_intake.claim_sequence,
    "resolve_provider_ids": claim_intake.resolve_provider_ids,
    "normalize_claims": claim_intake.normalize_claims,
    "intake_outcome_counts": claim_intake.intake_outcome_counts,
    "ingest_claim_files": claim_intake.ingest_claim_files,
    "claim_intake_quarantine": claim_intake.claim_intake_quarantine,
    # Fixed-width intake
    "parse_fixed_width": fixed_width_intake.parse_fixed_width,
    "duplicate_control_members": fixed_width_intake.duplicate_control_members,
    "ingest_fixed_width_claims": fixed_width_intake.ingest_fixed_width_claims,
    "fixed_width_quarantine": fixed_width_intake.fixed_width_quarantine,
    # Stored claims
    "claims_by_location": claim_state.claims_by_location,
    "map_payment_pref": claim_state.map_payment_pref,
    "product_drug_lookup": claim_state.product_drug_lookup,
    "build_claim_numbers": claim_state.build_claim_numbers,
    "mfr_cast_key_match": claim_state.mfr_cast_key_match,
    "partner_workload": claim_state.partner_workload,
    "attach_manufacturer_ref": claim_state.attach_manufacturer_ref,
    "forward_fill_process_date": claim_state.forward_fill_process_date,
    # Partners
    "partner_roster": partners.partner_roster,
    "notice_file_names": partners.notice_file_names,
    # Responses
    "latest_response": responses.latest_response,
    "latest_response_independent": responses.latest_response_independent,
    "latest_unsent_error": responses.latest_unsent_error,
    "repeated_responses": responses.repeated_responses,
    "orphan_responses": responses.orphan_responses,
    "load_response_errors": responses.load_response_errors,
    # Bank extract
    "changed_since_last_export": bank.changed_since_last_export,
    "bank_extract_incremental": bank.bank_extract_incremental,
    "bank_extract_snapshot": bank.bank_extract_snapshot,
    "last_export_by_type": bank.last_export_by_type,
    "assert_required_columns": bank.assert_required_columns,
    # Notice run
    "new_claim_notices": notices.new_claim_notices,
    "resend_notices": notices.resend_notices,
    "error_notices": notices.error_notices,
    "missing_partners": notices.missing_partners,
    "heartbeat_rows": notices.heartbeat_rows,
    "notice_run": notices.notice_run,
    "partner_file_counts": notices.partner_file_counts,
    "enforce_notice_contract": notices.enforce_notice_contract,
    "resolution_messages": notices.resolution_messages,
    "advance_location": notices.advance_location,
    "set_first_notice_date": notices.set_first_notice_date,
    "mark_errors_sent": notices.mark_errors_sent,
    # Payment feedback and payment request
    "gate_feedback_file_names": payments.gate_feedback_file_names,
    "load_payment_feedback": payments.load_payment_feedback,
    "known_payee_feedback": payments.known_payee_feedback,
    "unknown_payee_feedback": payments.unknown_payee_feedback,
    "latest_feedback_per_payee": payments.latest_feedback_per_payee,
    "classify_holds": payments.classify_holds,
    "hold_policy_matrix": payments.hold_policy_matrix,
    "feedback_file_counts": payments.feedback_file_counts,
    "payment_request_run": payments.payment_request_run,
    "update_claim_location": payments.update_claim_location,
    "replace_claim_messages": payments.replace_claim_messages,
    # Receipt run
    "receipt_run": receipts.receipt_run,
    "require_complete_receipts": receipts.require_complete_receipts,
    "append_location_history": receipts.append_location_history,
    # Claim queue
    "publish_claim_messages": messages.publish_claim_messages,
    "consume_claim_messages": messages.consume_claim_messages,
    "claim_message_dead_letters": messages.claim_message_dead_letters,
    "latest_message_by_id": messages.latest_message_by_id,
    "reconcile_claim_queue": messages.reconcile_claim_queue,
    # Negotiated prices
    "price_file_status": prices.price_file_status,
    "load_price_list": prices.load_price_list,
    # Reference data
    "refresh_drug_prices": reference_data.refresh_drug_prices,
    "mirror_providers": reference_data.mirror_providers,
    "recover_provider_npis": reference_data.recover_provider_npis,
    # Newly ingested claims
    "run_intake_day": intake_day.run_intake_day,
    "triage_new_claims": triage.triage_new_claims,
    # Refund amounts
    "true_up_refunds": refunds.true_up_refunds,
    "price_claims": refunds.price_claims,
    "reconcile_refunds": refunds.reconcile_refunds,
    "refund_cycle_times": refunds.refund_cycle_times,
    "settle_credits": refunds.settle_credits,
}
