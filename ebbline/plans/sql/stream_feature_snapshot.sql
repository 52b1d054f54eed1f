SELECT * FROM ${feature_snapshot}
