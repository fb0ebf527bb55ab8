"""Declared schemas of the system's tables and its fixed lookup codes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
QTY = T.DecimalType(15, 4)
TS = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType([
        _f("user_id", T.LongType(), False), _f("username", T.StringType(), False),
        _f("email", T.StringType(), False), _f("password_hash", T.StringType(), False),
        _f("role_id", T.IntegerType(), False), _f("created_at", TS)]),
    "assets": T.StructType([
        _f("asset_id", T.LongType(), False), _f("symbol", T.StringType(), False),
        _f("name", T.StringType(), False), _f("asset_type", T.StringType(), False),
        _f("current_price", MONEY, False), _f("last_updated", TS)]),
    "portfolios": T.StructType([
        _f("portfolio_id", T.LongType(), False), _f("user_id", T.LongType(), False),
        _f("name", T.StringType(), False), _f("total_value", MONEY)]),
    "holdings": T.StructType([
        _f("portfolio_id", T.LongType(), False), _f("asset_id", T.LongType(), False),
        _f("quantity", QTY, False), _f("average_buy_price", MONEY, False)]),
    "trade_requests": T.StructType([
        _f("request_id", T.LongType(), False), _f("user_id", T.LongType(), False),
        _f("portfolio_id", T.LongType(), False), _f("asset_id", T.LongType(), False),
        _f("type_id", T.IntegerType(), False), _f("quantity", QTY, False),
        _f("requested_price", MONEY, False), _f("status_id", T.IntegerType(), False),
        _f("created_at", TS), _f("actioned_at", TS)]),
    "trade_ledger": T.StructType([
        _f("transaction_id", T.LongType(), False), _f("request_id", T.LongType()),
        _f("portfolio_id", T.LongType(), False), _f("asset_id", T.LongType(), False),
        _f("type_id", T.IntegerType(), False), _f("quantity", QTY, False),
        _f("price_per_unit", MONEY, False), _f("transaction_date", TS)]),
    "audit_logs": T.StructType([
        _f("log_id", T.LongType(), False), _f("admin_id", T.LongType(), False),
        _f("action", T.StringType(), False), _f("timestamp", TS)]),
    "market_news": T.StructType([
        _f("news_id", T.LongType(), False), _f("headline", T.StringType(), False),
        _f("source", T.StringType(), False), _f("published_at", TS)]),
    "market_news_assets": T.StructType([
        _f("news_id", T.LongType(), False), _f("asset_id", T.LongType(), False)]),
    "order_tickets": T.StructType([
        _f("seq", T.LongType(), False), _f("user_id", T.LongType(), False),
        _f("portfolio_id", T.LongType(), False), _f("asset_id", T.LongType(), False),
        _f("action", T.StringType()), _f("transaction_type", T.StringType()),
        _f("quantity", T.StringType()), _f("price", T.StringType()),
        _f("submitted_at", TS, False)]),
    "request_decisions": T.StructType([
        _f("seq", T.LongType(), False), _f("request_id", T.LongType(), False),
        _f("admin_id", T.LongType(), False), _f("action", T.StringType()),
        _f("decided_at", TS, False)]),
    "legacy_dump": T.StructType([
        _f("line_no", T.LongType(), False), _f("line", T.StringType(), False)]),
}

# Tables a load, an integrity scan or a row count covers, in a fixed order.
CORE_TABLES = ["users", "assets", "portfolios", "holdings", "trade_requests",
               "trade_ledger", "audit_logs", "market_news", "market_news_assets"]
ALL_TABLES = CORE_TABLES + ["order_tickets", "request_decisions", "legacy_dump"]

# Fixed lookup codes of the system.
ROLE_NAMES = {1: "admin", 2: "user"}
TYPE_NAMES = {1: "BUY", 2: "SELL"}
STATUS_NAMES = {1: "PENDING", 2: "APPROVED", 3: "REJECTED"}
BUY, SELL = 1, 2
PENDING, APPROVED, REJECTED = 1, 2, 3
ADMIN_ROLE, USER_ROLE = 1, 2

# Quantity left after a sell at or below which a position is deleted.
DUST = "0.0001"
# Name given to a portfolio created for a user who has none.
DEFAULT_PORTFOLIO_NAME = "Main Node"


def not_null_columns(table: str) -> list[str]:
    """Columns the system declares NOT NULL."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]


def key_columns(table: str) -> list[str]:
    """Primary key of a table."""
    if table == "holdings":
        return ["portfolio_id", "asset_id"]
    if table == "market_news_assets":
        return ["news_id", "asset_id"]
    return [SCHEMAS[table].fields[0].name]
