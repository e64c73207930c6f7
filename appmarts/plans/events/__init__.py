"""Processing of raw event exports: shards, parameters, sessions and active devices."""
