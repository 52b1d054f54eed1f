-- What follows a weekly drop in each signal. A relation `signals` of the enclosing statement gives every
-- dated event once per `signal`, and says whether it is `counted` for that signal.
WITH nearby AS (SELECT *, unnest([-1, 0, 1, 2]) AS shift FROM signals),
cases AS (
    SELECT signal, count(*) FILTER (counted AND shift = -1) AS earlier,
        count(*) FILTER (counted AND shift = 0) AS later,
        coalesce(sum(deposit_amount_usd) FILTER (fintech_event_name = 'deposit_money' AND shift <= 0), 0) AS was,
        coalesce(sum(deposit_amount_usd) FILTER (fintech_event_name = 'deposit_money' AND shift > 0), 0) AS became
    FROM nearby
    WHERE week - 7 * shift + 20 <= (SELECT max(event_date_parsed) FROM flat_events)
    GROUP BY signal, user_pseudo_id, week - 7 * shift
)
SELECT signal,
    CASE WHEN later = 0 THEN 'stopped' WHEN later < earlier / 2 THEN 'over_half'
        WHEN later < earlier THEN 'up_to_half' ELSE 'no_drop' END AS band,
    count(*) AS cases, count(*) FILTER (became < was) AS decelerated,
    avg((became < was)::INT) AS deceleration_rate, sum(was)::BIGINT AS usd_before, sum(became)::BIGINT AS usd_after
FROM cases
WHERE earlier > 0 AND was > 0
GROUP BY ALL
