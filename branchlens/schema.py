"""Table schemas: the raw exports as stored, and the conformed ingest tables.

Every field is nullable. Money is ``decimal(18,2)`` in rupiah; timestamps are
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENTS = _schema([
    ("receipt_no", T.StringType()),
    ("source_file", T.StringType()),
    ("row_no", T.LongType()),
    ("branch_code", T.StringType()),
    ("year_code", T.StringType()),
    ("form_fee", T.StringType()),
    ("amount", MONEY),
    ("paid_at", T.TimestampNTZType()),
    ("payment_method", T.StringType()),
    ("reg_no", T.StringType()),
    ("note", T.StringType()),
])

ENROLLMENTS = _schema([
    ("reg_no", T.StringType()),
    ("source_file", T.StringType()),
    ("row_no", T.LongType()),
    ("exported_at", T.TimestampNTZType()),
    ("student_no", T.StringType()),
    ("branch_code", T.StringType()),
    ("year_code", T.StringType()),
    ("form_fee", T.StringType()),
    ("grade_code", T.StringType()),
    ("school", T.StringType()),
    ("district", T.StringType()),
    ("village", T.StringType()),
    ("package_fee", MONEY),
    ("total_paid", MONEY),
    ("balance", MONEY),
])

DISCOUNT_GRANTS = _schema([
    ("source_file", T.StringType()),
    ("row_no", T.LongType()),
    ("branch_code", T.StringType()),
    ("discount_name", T.StringType()),
    ("discount_amount", MONEY),
    ("reg_no", T.StringType()),
])

WORKBOOK_FILES = _schema([
    ("path", T.StringType()),
    ("modification_time", T.TimestampNTZType()),
    ("length", T.LongType()),
    ("content", T.BinaryType()),
])

UPLOADED_WORKBOOKS = _schema([
    ("path", T.StringType()),
    ("dataset", T.StringType()),
    ("modification_time", T.TimestampNTZType()),
    ("length", T.LongType()),
    ("content", T.BinaryType()),
])

ANALYST_QUESTIONS = _schema([
    ("question_id", T.LongType()),
    ("asked_at", T.TimestampNTZType()),
    ("branch_code", T.StringType()),
    ("question", T.StringType()),
])

MODEL_REPLIES = _schema([
    ("reply_id", T.LongType()),
    ("requested_at", T.TimestampNTZType()),
    ("segment", T.StringType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
])

REQUEST_REPLIES = _schema([
    ("reply_id", T.LongType()),
    ("requested_at", T.TimestampNTZType()),
    ("question_id", T.LongType()),
    ("branch_code", T.StringType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "enrollments": ENROLLMENTS,
    "discount_grants": DISCOUNT_GRANTS,
    "workbook_files": WORKBOOK_FILES,
    "analyst_questions": ANALYST_QUESTIONS,
    "model_replies": MODEL_REPLIES,
    "uploaded_workbooks": UPLOADED_WORKBOOKS,
    "request_replies": REQUEST_REPLIES,
}

# Export headers of each dataset and the canonical column each one feeds,
# in the order the conformed tables list them.
EXPORT_HEADERS: dict[str, dict[str, str]] = {
    "transactions": {
        "Lb": "branch_code",
        "Idtahun": "year_code",
        "Biaya F": "form_fee",
        "Jumlah": "amount",
        "Tanggal": "paid_at",
        "Type Bayar": "payment_method",
    },
    "students": {
        "No": "student_no",
        "lb": "branch_code",
        "TA": "year_code",
        "Biaya Formulir": "form_fee",
        "Jenjang": "grade_code",
        "Asal Sekolah": "school",
        "Kec Tinggal": "district",
        "Kel Tinggal": "village",
        "Biaya Paket": "package_fee",
        "Total Bayar": "total_paid",
        "Tagihan": "balance",
    },
    "discounts": {
        "Kode Lokasi": "branch_code",
        "Nama Diskon": "discount_name",
        "Besar Diskon": "discount_amount",
    },
}

# Canonical columns that are not text.
EXPORT_TYPES: dict[str, T.DataType] = {
    "amount": MONEY,
    "package_fee": MONEY,
    "total_paid": MONEY,
    "balance": MONEY,
    "discount_amount": MONEY,
    "paid_at": T.TimestampNTZType(),
}

DATASETS = tuple(EXPORT_HEADERS)


def conformed_schema(dataset: str) -> T.StructType:
    """Schema of a conformed ingest table: path, sheet row, canonical columns."""
    fields = [("path", T.StringType()), ("row_no", T.LongType())]
    for name in EXPORT_HEADERS[dataset].values():
        fields.append((name, EXPORT_TYPES.get(name, T.StringType())))
    return _schema(fields)
