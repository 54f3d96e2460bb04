"""Workflow code tables.

Codes are data, not constants buried in operators: every job takes these as
parameters and they default to the values below.
"""

from __future__ import annotations

# Claim-file source names and their data source codes.
SOURCE_CODES = {
    "RXSWITCH": "0",
    "PBMNORTH": "1",
    "PBMSOUTH": "2",
    "MAILRX": "3",
    "SPECRX": "4",
    "CLINRX": "5",
}
UNKNOWN_SOURCE_CODE = "0"

# Stored payment preferences and the partner payment codes they map to.
PAYMENT_PREF_CODES = {
    "Check": "CHK",
    "ELEC": "ACH",
    "ELCTRNC": "ACH",
    "EFT": "ACH",
}

# Message code -> workflow location it moves a claim to.
MESSAGE_LOCATIONS = {
    "051": "021",
    "052": "031",
    "201": "050",
    "155": "301",
    "301": "051",
    "310": "052",
}

# Triage message code -> location of a newly ingested claim.
TRIAGE_LOCATIONS = {
    "001": "001",
    "002": "101",
    "003": "101",
    "004": "101",
    "005": "001",
    "006": "101",
}

# Notice transactions that need a manufacturer response.
NEEDS_RESPONSE = ("001", "002")

# Workflow locations.
LOC_INGESTED = "000"
LOC_NEW = "011"
LOC_RESEND = "012"
LOC_PAYABLE = "041"
LOC_RECEIPT_PAID = "083"
LOC_RECEIPT_UNPAID = "087"
ACTIONABLE_LOCATIONS = (LOC_NEW, LOC_RESEND, LOC_PAYABLE, LOC_RECEIPT_PAID, LOC_RECEIPT_UNPAID)

# Receipt location -> message code the receipt run applies.
RECEIPT_MESSAGES = {LOC_RECEIPT_PAID: "301", LOC_RECEIPT_UNPAID: "310"}

# Notice routing message codes.
MSG_RESPONSE_NEEDED = "051"
MSG_NO_RESPONSE = "052"
MSG_PAY = "201"
MSG_HOLD = "155"

# Transaction codes.
TXN_RESEND = "090"
TXN_HEARTBEAT = "099"
TXN_RECEIPT = "200"
HEARTBEAT_ICN = "999999999999999"

# File types in the manifest.
FILE_RESPONSE = "003"
FILE_NOTICE = "004"
FILE_RECEIPT = "005"
FILE_BANK = "006"
FILE_PAYMENT = "008"
FILE_COMPLETED = "COMPLETED"
FILE_FAILED = "FAILED"

# Intake status and coverage.
STATUS_INGESTED = "ING"
COVERAGE_PART_D = "PartD"

# Characters allowed in raw claim fields; anything else rejects the row.
DISALLOWED_CHARS = "[^A-Za-z0-9 .-]"

# Stand-in for an open-ended date, the largest date a nanosecond timestamp holds.
OPEN_END_DATE = "2262-04-11"
# Bookmark used when nothing has been exported yet.
EPOCH_BOOKMARK = "1900-01-01 00:00:00"
# Lag added to the last export time before selecting changed rows.
DEFAULT_EXPORT_LAG_MINUTES = 5
