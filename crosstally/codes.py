"""Code values used in the plant, queue and ERP tables."""

from datetime import datetime

# Snapshot time of the sample extract that the jobs' default parameters refer to.
EXTRACT_TIME = datetime(2023, 10, 27, 18, 0)

# Queue messages: the plant's origin code and the status codes.
PLANT = "PLANT"
WAITING = "1"
INTEGRATED = "2"
FAILED = "3"
CANCELLED = "X"

# ERP flags.
DELETED = "*"
REVERSED = "S"

# Ledger movement codes for goods produced and goods consumed.
PRODUCTION = "010"
REQUISITION = "501"

# Movement classes of a slaughter pair. The two-letter prefix identifies the class family.
RAW_MATERIAL = "RE0"
FINISHED_GOODS = "PR0"
RAW_MATERIAL_PREFIX = "RE"
FINISHED_GOODS_PREFIX = "PR"

# The movement type of slaughter documents.
SLAUGHTER = "T817"

# Document directions.
INBOUND = "IN"
OUTBOUND = "OUT"

# Movement code and class used to post items, by direction.
POSTING_CODES = {INBOUND: PRODUCTION, OUTBOUND: REQUISITION}
POSTING_CLASSES = {INBOUND: FINISHED_GOODS, OUTBOUND: RAW_MATERIAL}

# Queue interface for production documents, by direction.
INTERFACES = {INBOUND: "RAA01", OUTBOUND: "RAA02"}
