"""Column names and event names shared across the library."""

USER = "user_pseudo_id"
SESSION = "ga_session_id"
TIME = "event_timestamp"
DATE = "event_date_parsed"
ACTION = "fintech_event_name"
AMOUNT = "deposit_amount_usd"
SHARD = "table_suffix"
COUNTRY = "primary_country"

VIEW_RATES = "view_yield_rates"
START_BUY = "initiate_crypto_buy"
START_VERIFICATION = "start_kyc_verification"
DEPOSIT = "deposit_money"

# Product actions in deposit funnel order.
PRODUCT_STEPS = (VIEW_RATES, START_BUY, START_VERIFICATION, DEPOSIT)

INFLOWS = (DEPOSIT,)
OUTFLOWS = ("withdraw_money", "refund")

# Placeholder for a missing country or medium in models and reports.
UNKNOWN = "Unknown"
