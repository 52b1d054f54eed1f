WITH balances AS (
    SELECT DISTINCT user_pseudo_id, event_date_parsed AS day,
        (sum(if(incoming, 1, -1) * deposit_amount_usd)
            OVER (PARTITION BY user_pseudo_id ORDER BY event_date_parsed))::BIGINT AS balance
    FROM ${cash_events}
    WHERE user_pseudo_id IS NOT NULL AND event_date_parsed IS NOT NULL AND deposit_amount_usd IS NOT NULL
)
SELECT b.user_pseudo_id,
    first(b.balance ORDER BY b.day DESC) AS net_usd,
    max(b.balance) AS peak_usd,
    first(b.day ORDER BY b.balance DESC, b.day) AS peak_day,
    greatest(max(earlier.balance - b.balance), 0) AS max_drawdown_usd,
    min(b.day) FILTER (earlier.balance > 0 AND 2 * b.balance <= earlier.balance) AS flight_day
FROM balances b
LEFT JOIN balances earlier ON earlier.user_pseudo_id = b.user_pseudo_id AND earlier.day < b.day
GROUP BY ALL
