"""Declared shape of the published star warehouse and where each table comes from."""

from __future__ import annotations

from starledger.operators.load import ColumnSpec as C
from starledger.operators.load import TableSpec

DIM_ADVISER = TableSpec("dim_adviser", [
    C("adviser_sk", "int"), C("adviser_id", "string", max_length=20), C("first_name", "string", max_length=50),
    C("last_name", "string", max_length=50), C("region", "string", max_length=50),
    C("experience_level", "string", max_length=20), C("hire_date", "date"), C("is_active", "boolean", default=True),
], primary_key="adviser_sk", unique=["adviser_id"])

DIM_CLIENT = TableSpec("dim_client", [
    C("client_sk", "bigint"), C("client_id", "string", max_length=20), C("first_name", "string", max_length=50),
    C("last_name", "string", max_length=50), C("date_of_birth", "date"), C("gender", "string", nullable=True, max_length=10),
    C("city", "string", max_length=80), C("country", "string", max_length=50, default="Germany"),
    C("acquisition_channel", "string", max_length=30),
], primary_key="client_sk", unique=["client_id"])

DIM_PRODUCT = TableSpec("dim_product", [
    C("product_sk", "int"), C("product_id", "string", max_length=20), C("product_name", "string", max_length=100),
    C("product_category", "string", max_length=40), C("provider", "string", max_length=80),
    C("risk_level", "string", max_length=20),
], primary_key="product_sk", unique=["product_id"])

FACT_CONTRACTS = TableSpec("fact_contracts", [
    C("contract_sk", "bigint"), C("contract_id", "string", max_length=30), C("adviser_sk", "int"),
    C("client_sk", "bigint"), C("product_sk", "int"), C("signing_date_sk", "int"),
    C("contract_value", "decimal(18,2)"), C("commission", "decimal(18,2)"),
    C("premium_monthly", "decimal(18,2)", nullable=True), C("duration_months", "smallint"),
    C("status", "string", max_length=20),
], primary_key="contract_sk", unique=["contract_id"])

# Published table -> (raw input table, spec), dimensions before the fact.
SOURCES = {
    "dim_adviser": ("adviser_roster", DIM_ADVISER),
    "dim_product": ("product_catalog", DIM_PRODUCT),
    "dim_client": ("client_profiles", DIM_CLIENT),
    "fact_contracts": ("contracts", FACT_CONTRACTS),
}
