"""Declarative record layouts and partner-file contracts.

Two objects describe every external shape the jobs read or write:

* ``Layout`` - a fixed-width record: field name, start, width and kind.
* ``Contract`` - an ordered list of typed columns plus the columns that must
  not be NULL.  Contracts drive projection, casting and the required-column
  checks before a partner file is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class FixedField:
    name: str
    start: int  # 1-based position of the first character
    width: int
    kind: str  # text, int, long, date, qty or filler


@dataclass(frozen=True)
class Layout:
    fields: tuple[FixedField, ...]
    record_length: int

    @property
    def data_fields(self) -> tuple[FixedField, ...]:
        return tuple(f for f in self.fields if f.kind != "filler")


# Fixed-width claim record, 305 characters: name, start, width, kind.
CLAIM_RECORD_LAYOUT = Layout(
    fields=(
        FixedField("record_id", 1, 3, "text"),
        FixedField("sequence_no", 4, 7, "int"),
        FixedField("responsecode", 11, 2, "text"),
        FixedField("adj_deletioncode", 13, 1, "text"),
        FixedField("date_of_service", 14, 8, "date"),
        FixedField("pres_serviceref_no", 22, 12, "long"),
        FixedField("fill_number", 34, 2, "int"),
        FixedField("service_providerId_qual", 36, 2, "text"),
        FixedField("service_provider_id", 38, 15, "text"),
        FixedField("alter_service_provid_qual", 53, 2, "text"),
        FixedField("alter_service_provid_id", 55, 15, "text"),
        FixedField("prescriberId_qual", 70, 2, "text"),
        FixedField("prescriber_id", 72, 35, "text"),
        FixedField("filler_1", 107, 40, "filler"),
        FixedField("product_service_id", 147, 40, "text"),
        FixedField("qty_dispensed", 187, 10, "qty"),
        FixedField("days_supply", 197, 3, "int"),
        FixedField("indicator", 200, 1, "text"),
        FixedField("filler_2", 201, 40, "filler"),
        FixedField("orgi_submit_cont", 241, 5, "text"),
        FixedField("claim_control_no", 246, 40, "text"),
        FixedField("card_holder_id", 286, 20, "text"),
    ),
    record_length=305,
)

# The 22 raw claim fields of the Parquet claim feed, in file order.
RAW_CLAIM_FIELDS = (
    "rec_type", "pde_rcvd_dt", "pde_rcvd_tm", "pkg_audt_key_id", "adjstmt_dltn_cd", "dos",
    "pres_srvc_ref_no", "fill_num", "srvc_prov_id_qlfr", "srvc_prov_id", "alt_srvc_prov_id_qlfr",
    "alt_srvc_prov_id", "phrmcy_srvc_type_cd", "prscrbr_qlfr", "prscrbr_id", "prod_srvc_id",
    "qty_dspnsd", "days_suply", "ind_340b", "sub_cntrct", "clm_cntl_num", "cardhldr_id",
)
ERROR_CODE_FIELDS = tuple(f"err_cd{i}" for i in range(1, 11))

# Fields of a claim queue message: the raw fields plus the stored claim key.
CLAIM_MESSAGE_FIELDS = RAW_CLAIM_FIELDS + (
    "data_src_cd", "received_id", "received_dt", "internal_claim_num", "curr_claim_stus_ref_cd",
)
MESSAGE_REQUIRED_KEYS = ("received_id", "received_dt", "internal_claim_num")


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(n, T._parse_datatype_string(t), n not in self.required) for n, t in self.columns]
        )

    def with_required(self, required: tuple[str, ...], name: str | None = None) -> "Contract":
        return Contract(name or self.name, self.columns, required)


_NOTICE_COLUMNS = (
    ("ICN", "string"),
    ("XREF_ICN", "string"),
    ("PROCESS_DT", "date"),
    ("TRANSACTION_CD", "string"),
    ("MEDICARE_SRC_OF_COVERAGE", "string"),
    ("SRVC_DT", "date"),
    ("RX_SRVC_REF_NUM", "string"),
    ("FILL_NUM", "tinyint"),
    ("SRVC_PRVDR_ID_QUALIFIER", "string"),
    ("SRVC_PRVDR_ID", "string"),
    ("PRESCRIBER_ID", "string"),
    ("NDC_CD", "string"),
    ("QUANTITY_DISPENSED", "decimal(10,3)"),
    ("DAYS_SUPPLY", "bigint"),
    ("SEC_340B_IND", "boolean"),
    ("SUBMT_CONTRACT", "string"),
    ("WAC", "decimal(13,5)"),
    ("MFP", "decimal(14,6)"),
    ("SDRA", "decimal(11,2)"),
    ("SRVC_PRVDR_PYMT_PREF", "string"),
    ("PREV_NDC_CD", "string"),
    ("PREV_PYMT_AMT", "decimal(11,2)"),
    ("PREV_PYMT_DT", "date"),
    ("PREV_PYMT_QUANTITY", "decimal(10,3)"),
    ("PREV_PYMT_MTHD_CD", "string"),
) + tuple((f"MRA_ERR_CD_{i}", "string") for i in range(1, 11)) + (
    ("PM_IND", "boolean"),
    ("PYMT_MTHD_CD", "string"),
    ("PYMT_AMT", "decimal(11,2)"),
    ("PYMT_RPT_DT", "date"),
    ("PYMT_RPT_TIME", "timestamp"),
    ("MRA_RECEIPT_DT", "date"),
    ("CLAIM_FINAL_DT", "date"),
    ("PYMT_NET_AMT", "decimal(11,2)"),
    ("PYMT_CREDIT", "decimal(11,2)"),
    ("CREDIT_BAL", "decimal(11,2)"),
    ("PYMT_MONIES", "decimal(11,2)"),
    ("EFT_NUM", "string"),
    ("EFT_DT", "date"),
    ("PYMT_PM_DT", "date"),
    ("SORT_KEY", "tinyint"),
)

# The 50-column notice and receipt file; strict files require these 15 columns.
NOTICE_CONTRACT = Contract(
    "notice",
    _NOTICE_COLUMNS,
    required=(
        "ICN", "PROCESS_DT", "TRANSACTION_CD", "MEDICARE_SRC_OF_COVERAGE", "SRVC_DT",
        "RX_SRVC_REF_NUM", "FILL_NUM", "SRVC_PRVDR_ID_QUALIFIER", "SRVC_PRVDR_ID", "PRESCRIBER_ID",
        "NDC_CD", "QUANTITY_DISPENSED", "DAYS_SUPPLY", "SUBMT_CONTRACT", "MFP",
    ),
)
# A file that carries a heartbeat row only needs its first four columns.
HEARTBEAT_CONTRACT = NOTICE_CONTRACT.with_required(
    ("ICN", "XREF_ICN", "PROCESS_DT", "TRANSACTION_CD"), name="heartbeat"
)

# Routing columns carried next to the 50 contract columns of a notice row.
NOTICE_ROUTING_COLUMNS = (
    ("RECEIVED_DT", "date"),
    ("RECEIVED_ID", "bigint"),
    ("DRUG_ID", "string"),
    ("MANUFACTURER_ID", "bigint"),
    ("MFR_REF_ID", "string"),
    ("MANUFACTURER_NAME", "string"),
)
NOTICE_ROW_COLUMNS = _NOTICE_COLUMNS + NOTICE_ROUTING_COLUMNS

# The 30-column payee bank file: (file column, bank_detail column, type).
BANK_FILE_MAPPING = (
    ("RecordOperation", "record_operation", "string"),
    ("OrganizationCode", "org_cd", "string"),
    ("PayeeID", "payee_id", "string"),
    ("OrganizationIdentifier", "org_id", "string"),
    ("OrganizationName", "org_name", "string"),
    ("OrganizationLegalName", "org_legal_name", "string"),
    ("OrganizationTIN", "org_tin", "string"),
    ("OrganizationTINType", "org_tin_type", "string"),
    ("ProfitNonprofit", "profit_nonprofit", "string"),
    ("OrganizationNPI", "org_npi", "string"),
    ("PaymentMode", "pymt_mode", "string"),
    ("RoutingTransitNumber", "routing_num", "string"),
    ("AccountNumber", "account_num", "string"),
    ("AccountType", "account_type", "string"),
    ("EffectiveStartDate", "eff_dt", "date"),
    ("EffectiveEndDate", "end_dt", "date"),
    ("AddressCode", "address_cd", "string"),
    ("AddressLine1", "address_line1", "string"),
    ("AddressLine2", "address_line2", "string"),
    ("CityName", "city_name", "string"),
    ("State", "state_cd", "string"),
    ("PostalCode", "postal_cd", "string"),
    ("ContactCode", "contact_cd", "string"),
    ("ContactFirstName", "contact_first_name", "string"),
    ("ContactLastName", "contact_last_name", "string"),
    ("ContactTitle", "contact_title", "string"),
    ("ContactPhone", "contact_phone", "string"),
    ("ContactFax", "contact_fax", "string"),
    ("ContactOtherPhone", "contact_other_phone", "string"),
    ("ContactEmail", "contact_email", "string"),
)
BANK_FILE_CONTRACT = Contract(
    "bank_file",
    tuple((name, typ) for name, _, typ in BANK_FILE_MAPPING),
    required=(
        "RecordOperation", "OrganizationCode", "PayeeID", "OrganizationIdentifier",
        "OrganizationName", "OrganizationLegalName", "EffectiveStartDate",
    ),
)

# The 8-column payment request file; every column is required.
PAYMENT_REQUEST_CONTRACT = Contract(
    "payment_request",
    (
        ("TransactionDate", "date"),
        ("PayeeId", "string"),
        ("TransactionId", "string"),
        ("ManufacturerId", "string"),
        ("DrugId", "string"),
        ("DispenserId", "string"),
        ("DisbursementAmount", "decimal(14,2)"),
        ("PaymentCategory", "string"),
    ),
    required=(
        "TransactionDate", "PayeeId", "TransactionId", "ManufacturerId", "DrugId",
        "DispenserId", "DisbursementAmount", "PaymentCategory",
    ),
)

# Required claim values of a receipt row; sort_key applies to paid receipts only.
RECEIPT_REQUIRED = (
    "mrn_process_dt", "internal_claim_num", "medicare_src_of_coverage", "srvc_dt",
    "rx_srvc_ref_num", "fill_num", "srvc_npi_num", "prescriber_id", "ndc_cd", "drug_id",
    "quantity_dispensed", "days_supply", "orig_submitting_contract_num", "mfp_amt", "mra_pm_yn",
    "mra_rfnd_calc_mthd_cd", "mra_rfnd_amt", "mra_received_dt", "sort_key",
)

# Price-list columns after the file name and line number, all text on arrival.
PRICE_LIST_FIELDS = (
    "ipay_year", "drug_id", "drug_name", "active_ingredient", "ndc_9", "ndc_cd", "xref_ndc_11",
    "mfp_eff_dt", "mfp_end_dt", "mfp_per_30", "mfp_per_unit", "mfp_per_pkg", "asof_dt",
    "type_of_update", "remarks",
)
