"""Declared schemas of the input tables and the report datasets."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "TIMESTAMP": TimestampType(),
    "BOOLEAN": BooleanType(),
    "BINARY": BinaryType(),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name TYPE, ..."`` (types of the tables above only)."""
    fields = []
    for name, dtype in re.findall(r"(\w+)\s+(DECIMAL\(\d+,\d+\)|\w+)", spec):
        dec = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", dtype)
        fields.append(StructField(name, DecimalType(int(dec[1]), int(dec[2])) if dec else _SIMPLE[dtype], True))
    return StructType(fields)


MOVEMENTS = columns(
    "posting_id BIGINT, period INT, company_id BIGINT, chart_id INT, account STRING, "
    "party_id BIGINT, amount DECIMAL(18,2), posted_at TIMESTAMP, loaded_at TIMESTAMP, "
    "voucher STRING, memo STRING"
)
BALANCES = columns(
    "period INT, company_id BIGINT, chart_id INT, account STRING, party_id BIGINT, "
    "opening DECIMAL(18,2), closing DECIMAL(18,2), extracted_at TIMESTAMP"
)
COMPANIES = columns("company_id BIGINT, company_name STRING, filer_tax_id STRING")
PARTIES = columns("party_id BIGINT, tax_id STRING, party_name STRING, party_type STRING")
ACCOUNTS = columns("account STRING, chart_id INT, description STRING")
RULES = columns("description STRING, rate DOUBLE, sign INT, concept STRING")
PAYABLES = columns(
    "source_file STRING, sheet_name STRING, row_number INT, tax_id DOUBLE, vendor_name STRING, "
    "amount DOUBLE, account DOUBLE, cost_center STRING"
)

# Tables that single jobs need beside the seven of every extract.
YEAR_OPENINGS = columns(
    "period INT, company_id BIGINT, chart_id INT, account STRING, party_id BIGINT, opening DECIMAL(18,2), extracted_at TIMESTAMP"
)
PAYEE_REGISTER = columns("vendor_id BIGINT, tax_id STRING, vendor_name STRING")
JOURNAL_LINES = columns("line_id BIGINT, voucher_id BIGINT, period INT, company_id BIGINT, account STRING, amount DECIMAL(18,2)")
WORKBOOK_FILES = columns("path STRING, modified_at TIMESTAMP, content BINARY")

INPUTS = {
    "movements": MOVEMENTS,
    "balances": BALANCES,
    "companies": COMPANIES,
    "parties": PARTIES,
    "accounts": ACCOUNTS,
    "withholding_rules": RULES,
    "payables": PAYABLES,
    "year_openings": YEAR_OPENINGS,
    "payee_register": PAYEE_REGISTER,
    "journal_lines": JOURNAL_LINES,
    "workbook_files": WORKBOOK_FILES,
}

# Key of a ledger balance; postings carry the same five columns.
BALANCE_KEY = ["period", "company_id", "chart_id", "account", "party_id"]

# The eleven columns the detail report groups postings by (party_id is not one).
DETAIL_GROUP_KEY = [
    "account",
    "tax_id",
    "party_name",
    "party_type",
    "description",
    "company_id",
    "company_name",
    "opening",
    "stored_closing",
    "period",
    "chart_id",
]

DETAIL = columns(
    "account STRING, tax_id STRING, party_name STRING, party_type STRING, description STRING, "
    "company_id BIGINT, company_name STRING, opening DECIMAL(18,2), amount DECIMAL(38,2), "
    "closing DECIMAL(38,2), period INT, chart_id INT, base DOUBLE, withheld DECIMAL(38,2), "
    "concept STRING, concept_type STRING"
)
PAYABLES_DETAIL = StructType(DETAIL.fields[:15])
# The payables sheet under its filed headers; a sheet's numbers are doubles.
PAYABLES_SHEET = columns(
    "CUENTA STRING, NIT_TERCERO STRING, NOMBRE_TERCERO STRING, TIPO STRING, DESCRIPCION STRING, CODIGO_EMPRESA BIGINT, "
    "NOMBRE_EMPRESA STRING, INICIAL DOUBLE, VALOR DOUBLE, SALDO DOUBLE, PERIODO INT, ETCT INT, BASE DOUBLE, "
    "RETENCION DOUBLE, CONCEPTO STRING"
)
SUMMARY = columns(
    "company_id BIGINT, company_name STRING, filer_tax_id STRING, account_group STRING, balance BIGINT"
)
