SELECT * FROM ${shards_to_mart}
