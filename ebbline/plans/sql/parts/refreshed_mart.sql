-- The mart after a refresh at each `as_of` of a relation `as_ofs` that the enclosing statement defines.
SELECT * EXCLUDE (as_of, refreshed), as_of - 172_800_000_000 AS feature_cutoff
FROM (FROM ${features} WHERE refreshed UNION ALL BY NAME FROM user_mart)
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY as_of DESC NULLS LAST) = 1
