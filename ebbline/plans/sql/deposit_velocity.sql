SELECT user_pseudo_id, day, deposits, deposit_usd,
    week_deposits / 7 AS count_velocity, week_usd / 7 AS usd_velocity
FROM ${depositor_days}
