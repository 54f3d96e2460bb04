"""Publishing the notice run: files written per partner match the run's rows and counts."""

import os

import pytest
from pyspark.sql import functions as F

from refundline.contracts import NOTICE_CONTRACT
from refundline.plans import notices

from tests.conftest import data_root


def test_published_files_hold_the_run(spark, sf_dir, scratch):
    root = os.path.join(scratch, "notices")
    manifest = notices.publish_notice_run(spark, sf_dir, root)
    run_rows = notices.notice_run(spark, sf_dir)
    per_partner = {(r.MANUFACTURER_ID, r.DRUG_ID): r["count"] for r in run_rows.groupBy("MANUFACTURER_ID", "DRUG_ID").count().collect()}
    written = {}
    for r in manifest.collect():
        written[(r.MANUFACTURER_ID, r.DRUG_ID)] = written.get((r.MANUFACTURER_ID, r.DRUG_ID), 0) + r.file_rec_cnt
    assert written == per_partner
    back = spark.read.parquet(root)
    assert back.count() == run_rows.count()
    placed = back.select("MANUFACTURER_ID", "DRUG_ID", "file_seq", F.col("_metadata.file_name").alias("f"),
                         F.col("_metadata.row_index").alias("pos")).collect()
    by_partner = {}
    for r in placed:
        by_partner.setdefault((r.MANUFACTURER_ID, r.DRUG_ID), []).append((r.f, r.pos, r.file_seq))
    for partner, items in by_partner.items():
        seqs = [s for _, _, s in sorted(items)]
        assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs), partner


@pytest.mark.parametrize("publish", [notices.publish_notice_run, notices.run_daily_notices])
def test_partners_with_all_rows_withheld_get_an_empty_file(spark, scratch, publish):
    tables = os.path.join(data_root(), "sf0.001")
    root = os.path.join(scratch, "notices")
    written = {}
    for r in publish(spark, tables, root).collect():
        written[r.MANUFACTURER_ID, r.DRUG_ID] = written.get((r.MANUFACTURER_ID, r.DRUG_ID), 0) + r.file_rec_cnt
    assert written == {(r.mfr_id, r.drug_id): r.file_rec_cnt for r in notices.partner_file_counts(spark, tables).collect()}
    assert 0 in written.values()
    for folder, _, files in os.walk(os.path.join(root, "files")):
        for f in files:
            if f.endswith(".parquet"):
                assert spark.read.parquet(os.path.join(folder, f)).columns == [name for name, _ in NOTICE_CONTRACT.columns]


def test_published_receipts_hold_the_run(spark, sf_dir, scratch):
    from refundline.plans import receipts

    root = os.path.join(scratch, "receipts")
    manifest = receipts.publish_receipt_run(spark, sf_dir, root)
    run_rows = receipts.receipt_run(spark, sf_dir)
    per_partner = {(r.MANUFACTURER_ID, r.DRUG_ID): r["count"] for r in run_rows.groupBy("MANUFACTURER_ID", "DRUG_ID").count().collect()}
    written = {}
    for r in manifest.collect():
        written[(r.MANUFACTURER_ID, r.DRUG_ID)] = written.get((r.MANUFACTURER_ID, r.DRUG_ID), 0) + r.file_rec_cnt
    assert written == per_partner
    assert {r.claim_file_type_cd for r in manifest.collect()} <= {"005"}


def test_daily_notice_run_writes_every_output(spark, sf_dir, scratch):
    root = os.path.join(scratch, "daily")
    manifest = notices.run_daily_notices(spark, sf_dir, root).collect()
    from refundline.plans import partners

    names = {(r.mfr_id, r.drug_id): (r.folder, r.file_name) for r in partners.notice_file_names(spark, sf_dir).collect()}
    on_disk = {}
    for folder, _, files in os.walk(os.path.join(root, "files")):
        for f in files:
            if f.endswith(".parquet"):
                on_disk[os.path.relpath(os.path.join(folder, f), os.path.join(root, "files"))] = True
    for r in manifest:
        folder, name = names[(r.MANUFACTURER_ID, r.DRUG_ID)]
        assert r.claim_file_name == name or r.claim_file_name.startswith(name[:-len(".parquet")] + "_")
        assert os.path.join(folder, r.claim_file_name).rstrip("/") in on_disk
    assert {(r.MANUFACTURER_ID, r.DRUG_ID) for r in manifest} == set(names)
    run_rows = notices.notice_run(spark, sf_dir)
    assert sum(r.file_rec_cnt for r in manifest) == run_rows.count()
    back = spark.read.option("recursiveFileLookup", True).parquet(os.path.join(root, "files"))
    assert back.columns == [name for name, _ in NOTICE_CONTRACT.columns]
    assert len(manifest) == len(names)
    for sub in ("claim_location", "location_history", "first_notice_dates", "response_errors", "outbox"):
        assert os.path.isdir(os.path.join(root, sub)), sub
    moved = spark.read.parquet(os.path.join(root, "claim_location")).filter("moved").count()
    assert spark.read.parquet(os.path.join(root, "location_history")).count() == moved


def test_daily_receipt_run_writes_every_output(spark, sf_dir, scratch):
    from refundline.plans import receipts

    root = os.path.join(scratch, "daily_receipts")
    manifest = receipts.run_daily_receipts(spark, sf_dir, root).collect()
    assert all("_MRR_" in r.claim_file_name and r.claim_file_type_cd == "005" for r in manifest)
    delivered = sum(r.file_rec_cnt for r in manifest)
    moved = spark.read.parquet(os.path.join(root, "claim_location"))
    assert moved.count() == delivered
    assert spark.read.parquet(os.path.join(root, "location_history")).count() == moved.filter("moved").count()
    held = 0
    if os.path.isdir(os.path.join(root, "quarantine")):
        held = spark.read.option("header", True).csv(os.path.join(root, "quarantine")).count()
    assert delivered + held == receipts.receipt_run(spark, sf_dir).count()
