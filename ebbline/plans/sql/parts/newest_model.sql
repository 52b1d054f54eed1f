SELECT * FROM model_weights WHERE model_version = (SELECT max(model_version) FROM model_weights)
