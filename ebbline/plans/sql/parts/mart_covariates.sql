WITH users AS (FROM user_mart)
SELECT * FROM ${covariates}
